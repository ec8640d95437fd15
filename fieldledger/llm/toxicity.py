"""Toxicity scoring with a weighted lexicon, either handwritten or trained on labelled documents."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from fieldledger.llm.lexicon import (
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    normalize_text,
    folding_table,
)
from fieldledger.session import register_pickle_by_value
from fieldledger.workspace import Scratch

register_pickle_by_value(__name__)

_STEM_LENGTHS = range(3, 11)

# Minimum ratio of an entry's frequency in toxic texts to its frequency in clean texts.
_MIN_RATE_RATIO = 30

# Minimum log-likelihood ratio for an entry's counts to be considered significant.
_MIN_SIGNIFICANCE = 6

# Number of candidates to collect per entry, since only the best stem of each word is kept.
_CANDIDATES_PER_ENTRY = 16

_RIDGE, _FIT_STEPS = 0.02, 1500


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace the ``toxicity`` column, a score from 0 to 1 that depends only on the row's text.

    Texts that are null, empty or have no lexicon match are scored from the lexicon's bias alone.
    """
    folding = folding_table()

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon, folding)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it twice.
    scored = wrap_rows(
        docs,
        F.arrow_udf(score_batches, "double")
        .asNondeterministic()(text_or_empty())
        .alias("score"),
    )
    return unwrap_rows(scored, toxicity=F.col("score"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity is below ``threshold``, with their columns unchanged."""
    return unwrap_rows(
        score_toxicity(wrap_rows(docs, F.col("text")), lexicon).filter(
            F.col("toxicity") < threshold
        )
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 5_000,
    max_entries: int = 1_000,
    exceptions: Sequence[str] = (),
) -> Lexicon:
    """Train a lexicon on at most ``sample_per_label`` documents per class, sampled by a hash of their ids.

    Entries are the words and stems that are far more frequent in toxic texts, weighted by logistic
    regression. Words that match such a stem but occur mostly in clean texts are added to ``exceptions``.

    ``labels`` has the columns ``doc_id`` and ``toxic``. Null ids and labels are ignored, and an id is toxic
    if any of its labels is. If several texts share an id, the lexicographically smallest is used. Without
    toxic examples the lexicon is empty and flags nothing as toxic.
    """
    folding = folding_table()
    with Scratch() as scratch:
        labelled = labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
        ).dropna()
        labelled = scratch.copy(
            labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        sample = scratch.copy(_sample_by_label(docs, labelled, sample_per_label))
        word_counts = sample.mapInArrow(
            partial(_count_words, folding), "word string, toxic long, clean long"
        ).groupBy("word")
        word_counts = scratch.copy(
            word_counts.agg(
                F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        entries = _select_significant_entries(word_counts, max_entries)
        if not entries:
            return Lexicon({}, tuple(exceptions))

        exceptions = (
            *exceptions,
            *_find_benign_words(word_counts, entries, max_entries),
        )
        feature_fn = partial(
            _extract_features, Lexicon(dict.fromkeys(entries, 1.0), exceptions), folding
        )
        examples = sample.mapInArrow(
            feature_fn, "toxic boolean, entries array<long>, evidence array<double>"
        ).toArrow()
        weights, bias = _fit_logistic_regression(
            examples,
            len(entries),
            labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0],
        )
    return Lexicon(
        {entry: weight for entry, weight in zip(entries, weights) if weight > 0},
        exceptions,
        bias,
    )


def _sample_by_label(docs: DataFrame, labelled: DataFrame, per_label: int) -> DataFrame:
    toxic, clean = (
        labelled.filter(condition).orderBy(F.xxhash64("doc_id")).limit(per_label)
        for condition in ("toxic", "!toxic")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("toxic", "text")
        .distinct()
    )


def _count_words(
    folding: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each batch."""
    for batch in batches:
        toxic_freq, clean_freq = Counter(), Counter()
        for is_toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            (toxic_freq if is_toxic else clean_freq).update(
                set(normalize_text(text.as_py(), folding).split())
            )
        if words := list(toxic_freq.keys() | clean_freq.keys()):
            counts = {
                "toxic": [toxic_freq[word] for word in words],
                "clean": [clean_freq[word] for word in words],
            }
            yield pa.record_batch({"word": words, **counts})


def _select_significant_entries(word_counts: DataFrame, max_entries: int) -> list[str]:
    """Select the most significant words and stems, such that no two entries match the same word."""
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return []
    stems = (
        F.when(F.length("word") > length, F.substring("word", 1, length))
        for length in _STEM_LENGTHS
    )
    patterns = word_counts.withColumn(
        "pattern", F.explode(F.array(F.concat("word", F.lit(" ")), *stems))
    ).dropna()
    counts = patterns.groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    significance = toxic * F.log(toxic / pooled_rate / total_toxic) + F.zeroifnull(
        clean * F.log(clean / pooled_rate / total_clean)
    )
    candidates = counts.filter(
        toxic * total_clean >= _MIN_RATE_RATIO * clean * total_toxic
    ).withColumn("g", significance)
    candidates = candidates.filter(F.col("g") >= _MIN_SIGNIFICANCE).orderBy(
        F.desc("g"), F.desc("pattern")
    )

    selected, covered_prefixes = {}, set()
    for (pattern,) in (
        candidates.select("pattern")
        .limit(_CANDIDATES_PER_ENTRY * max_entries)
        .collect()
    ):
        prefixes = {pattern[:length] for length in _STEM_LENGTHS}
        if pattern not in covered_prefixes and selected.keys().isdisjoint(prefixes):
            selected[pattern] = (
                pattern.rstrip() if pattern.endswith(" ") else pattern + STEM_WILDCARD
            )
            covered_prefixes |= prefixes
    return list(selected.values())[:max_entries]


def _find_benign_words(
    word_counts: DataFrame, entries: Sequence[str], limit: int
) -> list[str]:
    stems = [
        entry.removesuffix(STEM_WILDCARD)
        for entry in entries
        if entry.endswith(STEM_WILDCARD)
    ]
    has_stem = F.exists(
        F.split(F.lit(" ".join(stems)), " "),
        lambda stem: (stem != "") & F.startswith("word", stem),
    )
    benign_words = (
        word_counts.filter("clean > toxic + 1")
        .filter(has_stem)
        .orderBy(F.desc("clean"), "word")
    )
    return [word for (word,) in benign_words.select("word").limit(limit).collect()]


def _extract_features(
    lexicon: Lexicon, folding: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon, folding)
    for batch in batches:
        features = [matcher.evidence(text.as_py()) for text in batch["text"]]
        entries = pa.array(
            [list(evidence) for evidence in features], pa.list_(pa.int64())
        )
        values = pa.array(
            [list(evidence.values()) for evidence in features], pa.list_(pa.float64())
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "entries": entries, "evidence": values}
        )


def _fit_logistic_regression(
    examples: pa.Table, entry_count: int, toxic_prior: float
) -> tuple[list[float], float]:
    """Fit a ridge logistic regression with non-negative weights, using accelerated projected gradient descent.

    The sample may be class-balanced, so examples are reweighted to ``toxic_prior``, the toxic fraction of all labels.
    """
    labels = examples["toxic"].to_numpy()
    entries = examples["entries"].combine_chunks()
    sample_weights = np.where(
        labels, toxic_prior / labels.mean(), (1 - toxic_prior) / (1 - labels.mean())
    )
    example_ids = np.arange(len(labels))
    rows = np.append(np.repeat(example_ids, entries.value_lengths()), example_ids)
    columns = np.append(entries.flatten(), np.full(len(labels), entry_count))
    values = np.append(
        examples["evidence"].combine_chunks().flatten(), np.ones(len(labels))
    )

    # An upper bound on the curvature along each weight gives a safe step size without a line search.
    curvature = (
        np.bincount(
            columns, values * (sample_weights * np.bincount(rows, values))[rows]
        )
        / 4
        + _RIDGE
    )
    lower_bounds = np.append(np.zeros(entry_count), -np.inf)
    weights = lookahead = np.zeros(entry_count + 1)
    for step in range(_FIT_STEPS):
        errors = sample_weights * (
            (1 + np.tanh(np.bincount(rows, values * lookahead[columns]) / 2)) / 2
            - labels
        )
        gradient = np.bincount(columns, values * errors[rows]) + _RIDGE * lookahead
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    *weights, bias = weights.round(4).tolist()
    return weights, bias
