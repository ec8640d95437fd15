"""Score texts with a log-bilinear language model over the full vocabulary of a corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The network
predicts a token's *class*: the most frequent words each have their own class, and the rest are bucketed
by their first two bytes. Within a class, a word's probability is proportional to its smoothed count, and
each class reserves mass for one unseen word. Probabilities are therefore normalized for any vocabulary
size, while the network and all other data sent to tasks have a fixed size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.llm.documents import (
    select_keyed_texts,
    unwrap_rows,
    text_or_empty,
    join_annotations,
)
from fieldledger.llm.log_bilinear import LogBilinear
from fieldledger.llm.words import (
    SLICE_BYTES,
    normalize_ascii,
    mix64,
    bounds_to_segment_ids,
    split_words,
    get_text_buffers,
    slice_text_batches,
)
from fieldledger.operators.joins import spread_join
from fieldledger.session import register_pickle_by_value
from fieldledger.workspace import materialize, short_lived_copy

register_pickle_by_value(__name__)

# Additive smoothing applied to every count.
SMOOTHING = 0.5

# A token is a 64-bit hash whose low byte is its spelling class. Class 0 is reserved for the end token.
_SPELLING_CLASSES = 256
_END_TOKEN = 0


@dataclass(frozen=True)
class ModelConfig:
    """Language model hyperparameters.

    The top ``output_words`` by frequency get their own output class, and the top ``input_words`` their own embedding.
    Counts for up to ``shipped_words`` words are sent to each task; counts for rarer words are looked up with a join.
    """

    context: int = 5
    dimensions: int = 16
    output_words: int = 256
    input_words: int = 2048
    shipped_words: int = 1 << 19
    passes: int = 1


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens`` and their ``counts``, sorted by descending count, plus corpus-wide totals."""

    tokens: np.ndarray
    counts: np.ndarray
    class_masses: np.ndarray
    input_words: int
    total_tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the full table of ``token`` counts, and the vocabulary of frequent words."""

    network: LogBilinear
    counts: DataFrame
    vocabulary: Vocabulary


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on them. Reads only ``text``, treating null as empty.

    In each epoch, every task trains a replica of the network on its partition, and the replicas are averaged.
    An empty corpus produces a model with an empty vocabulary.
    """
    texts = docs.select(text_or_empty().alias("text"))
    counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    vocabulary = _build_vocabulary(counts, config)
    frequencies = vocabulary.class_masses / vocabulary.class_masses.sum()
    n_inputs = _SPELLING_CLASSES + vocabulary.input_words
    network = LogBilinear.untrained(
        n_inputs, frequencies, config.context, config.dimensions
    )
    for _ in range(config.passes if vocabulary.total_tokens else 0):
        network = _train_epoch(texts, vocabulary, network)
    return LanguageModel(network, counts, vocabulary)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``n_tokens``, ``n_known``, ``base_score`` and ``score`` columns.

    ``score`` is the model's log10 probability of the text, and ``base_score`` is the smoothed unigram baseline.
    ``n_known`` is the number of tokens seen in training. A null or empty text contains only the end token.
    """
    texts = select_keyed_texts(docs)
    vocabulary = model.vocabulary
    schema = StructType.fromDDL(
        "n_tokens long, n_known long, log_counts double, log_rest double, rare array<long>"
    )
    scored = texts.mapInArrow(
        partial(_score_batches, vocabulary, model.network),
        schema.add(texts.schema["key"]),
    )
    with short_lived_copy(scored.dropDuplicates(["key"])) as scored:
        rare_tokens = spread_join(
            scored.select("key", F.explode("rare").alias("token")),
            model.counts,
            "token",
            "left",
        )
        log_count = F.log10(F.zeroifnull("count") + SMOOTHING)
        rare_tokens = rare_tokens.select(
            "key",
            F.isnotnull("count").cast("long").alias("n_known"),
            log_count.alias("log_counts"),
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "log_counts", "log_rest")
        )
        annotations = materialize(
            scored.unionByName(rare_tokens, allowMissingColumns=True)
            .groupBy("key")
            .agg(*sums)
        )

    log_mass = np.log10(
        vocabulary.total_tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
    )
    return unwrap_rows(
        join_annotations(docs, annotations),
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_known"),
        base_score=F.col("log_counts") - F.col("n_tokens") * float(log_mass),
        score=F.col("log_counts") + F.col("log_rest"),
    )


def _build_vocabulary(counts: DataFrame, config: ModelConfig) -> Vocabulary:
    """Build the vocabulary, deriving class totals and the ``shipped_words`` count cutoff from a bounded histogram."""
    spelling_class = F.col("token").bitwiseAND(_SPELLING_CLASSES - 1)
    magnitude = F.floor(8 * F.log2("count"))
    histogram = counts.groupBy(
        spelling_class.alias("spelling"), magnitude.alias("magnitude")
    )
    histogram = histogram.agg(
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.max("count").alias("most"),
    )
    histogram = (
        histogram.toArrow().to_pandas().sort_values("magnitude", ascending=False)
    )
    cutoff_magnitude = (
        histogram.magnitude[histogram.words.cumsum() > config.shipped_words]
        .to_numpy()
        .max(initial=-1)
    )
    cutoff_count = int(
        histogram.most[histogram.magnitude == cutoff_magnitude]
        .to_numpy()
        .max(initial=0)
    )
    frequent = counts.where(F.col("count") > cutoff_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = frequent["token"].to_numpy()
    token_counts = frequent["count"].to_numpy()

    word_masses = token_counts[: config.output_words] + SMOOTHING
    spelling_masses = (
        np.bincount(
            histogram.spelling,
            histogram.tokens + SMOOTHING * histogram.words,
            _SPELLING_CLASSES,
        )
        + SMOOTHING
    )
    spelling_masses -= np.bincount(
        tokens[: len(word_masses)] % _SPELLING_CLASSES, word_masses, _SPELLING_CLASSES
    )
    totals = int(histogram.tokens.sum()), int(histogram.words.sum())
    return Vocabulary(
        tokens,
        token_counts,
        np.append(spelling_masses, word_masses),
        config.input_words,
        *totals
    )


def _train_epoch(
    texts: DataFrame, vocabulary: Vocabulary, network: LogBilinear
) -> LogBilinear:
    replicas = texts.mapInArrow(
        partial(_train_replica, vocabulary, network),
        "row long, tokens long, vector array<double>",
    )
    weighted_means = (
        F.sum(F.col("vector")[i] * F.col("tokens")) / F.sum("tokens")
        for i in range(network.parameters.shape[1])
    )
    averaged = (
        replicas.groupBy("row")
        .agg(F.array(*weighted_means).alias("vector"))
        .toArrow()
        .sort_by("row")
    )
    return replace(
        network, parameters=np.array(averaged["vector"].to_pylist(), np.float32)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat token array and its offsets: the start of each text, followed by the end of the last."""
    data, offsets = get_text_buffers(texts)
    data = normalize_ascii(data)
    words = split_words(data, offsets)
    prefixes = (
        data[words.starts].astype(np.uint64) << 8
        | data[np.minimum(words.starts + 1, words.ends - 1)]
    )
    tokens = (
        words.hashes // _SPELLING_CLASSES * _SPELLING_CLASSES
        + ((mix64(prefixes) >> 32) * (_SPELLING_CLASSES - 1) >> 32)
        + 1
    )
    return np.insert(
        tokens.view(np.int64), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 32 * SLICE_BYTES):
        tokens = np.concatenate(
            [_tokenize(chunk["text"])[0] for chunk in slice_text_batches([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


class _EncodedExamples:
    """Texts encoded as network contexts and targets. ``ranks`` is -1 for tokens not in ``vocabulary.tokens``."""

    def __init__(
        self, texts: pa.Array, vocabulary: Vocabulary, index: pd.Index, context: int
    ) -> None:
        self.tokens, self.bounds = _tokenize(texts)
        self.ranks, self.rows = index.get_indexer(self.tokens), bounds_to_segment_ids(
            self.bounds
        )
        self.targets = self._symbols(len(vocabulary.class_masses) - _SPELLING_CLASSES)
        # Left-pad each text with a full context window of end tokens.
        positions = np.arange(len(self.tokens)) + context * self.rows
        padded = np.full(len(self.tokens) + context * len(texts), _END_TOKEN)
        padded[positions + context] = self._symbols(vocabulary.input_words)
        self.contexts = np.lib.stride_tricks.sliding_window_view(padded, context)[
            positions
        ]

    def _symbols(self, top_k: int) -> np.ndarray:
        in_top_k = (self.ranks >= 0) & (self.ranks < top_k)
        return np.where(
            in_top_k,
            _SPELLING_CLASSES + self.ranks,
            self.tokens & _SPELLING_CLASSES - 1,
        )


def _train_replica(
    vocabulary: Vocabulary, network: LogBilinear, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    network = replace(network, parameters=network.parameters.copy())
    index = pd.Index(vocabulary.tokens)
    squared_gradients = np.ones(len(network.parameters), np.float32)
    rng = np.random.default_rng(0)
    n_tokens = 0
    for batch in slice_text_batches(batches):
        examples = _EncodedExamples(batch["text"], vocabulary, index, network.context)
        network.train(examples.contexts, examples.targets, squared_gradients, rng)
        n_tokens += len(examples.targets)
    if n_tokens:
        row_indices = np.arange(len(network.parameters))
        vectors = network.parameters.tolist()
        yield pa.record_batch(
            {
                "row": row_indices,
                "tokens": np.full_like(row_indices, n_tokens),
                "vector": vectors,
            }
        )


def _score_batches(
    vocabulary: Vocabulary, network: LogBilinear, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores for each text.

    A token's probability is its smoothed count times a residual factor. Counts for ``rare`` tokens are joined in later.
    """
    index = pd.Index(vocabulary.tokens)
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)
    for batch in slice_text_batches(batches):
        examples = _EncodedExamples(batch["text"], vocabulary, index, network.context)
        class_log_probs = network.log_probabilities(
            examples.contexts, examples.targets
        ) / np.log(10)
        log_residuals = (
            class_log_probs - np.log10(vocabulary.class_masses)[examples.targets]
        )
        rare_indices = np.flatnonzero(examples.ranks < 0)
        rare_bounds = np.searchsorted(rare_indices, examples.bounds)
        yield pa.record_batch(
            {
                "n_tokens": np.diff(examples.bounds),
                "n_known": np.diff(examples.bounds - rare_bounds),
                "log_counts": np.bincount(examples.rows, log_counts[examples.ranks]),
                "log_rest": np.bincount(examples.rows, log_residuals),
                "rare": pa.ListArray.from_arrays(
                    rare_bounds, examples.tokens[rare_indices]
                ),
                "key": batch["key"],
            }
        )
