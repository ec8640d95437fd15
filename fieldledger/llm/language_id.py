"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from sample text. A document is compressed
with each dictionary and assigned the language that gives the smallest output.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.errors import SettingsError
from fieldledger.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Together with the dictionary size, this limits the amount of data sent to each task.
MAX_LANGUAGES = 256

_EXCERPT_CHARS = 1024

# Compress in blocks; otherwise a long text would mostly match against itself instead of the dictionary.
_BLOCK_BYTES = 2048

# Saving this many compressed bytes makes a language e times as likely.
_BYTES_PER_NAT = 2

_NOT_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

_PREDICTION_SCHEMA = "struct<closest: string, margin: double, confidence: double>"


def train_dictionaries(
    docs: DataFrame, sample_size: int = 256, dictionary_bytes: int = 1 << 17
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from the middle excerpts of up to ``sample_size`` distinct texts.

    Rows are sampled by text hash, so the result does not depend on ids or partitioning.
    Rows with a null ``lang`` or no letters are ignored.
    """
    excerpt_start = F.greatest((F.length("text") - _EXCERPT_CHARS) / 2, F.lit(1)).cast(
        "int"
    )
    excerpts = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")).select(
        "lang",
        F.xxhash64("text").alias("draw"),
        F.substring("text", excerpt_start, _EXCERPT_CHARS).alias("excerpt"),
    )
    # Take the lowest hash in each bucket to avoid shuffling all texts of a language to a single task.
    buckets = excerpts.groupBy("lang", F.pmod("draw", F.lit(sample_size)))
    sampled_excerpts = buckets.agg(F.min_by("excerpt", "draw"))

    samples = defaultdict(list)
    for language, _, excerpt in sorted(
        sampled_excerpts.limit(MAX_LANGUAGES * sample_size + 1).collect()
    ):
        samples[language].append(_normalize_text(excerpt))
    if len(samples) > MAX_LANGUAGES:
        raise SettingsError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        language: b"".join(text[: dictionary_bytes // len(texts)] for text in texts)
        for language, texts in samples.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add or replace the ``language``, ``closest``, ``margin`` and ``confidence`` columns.

    ``closest`` is the language with the smallest compressed size, with ties broken by name. ``margin``
    is the fraction of bytes saved relative to the runner-up, and ``confidence`` ranges from 0 to 1.
    ``language`` equals ``closest``, or ``und`` if the margin is below ``min_margin``. If the text is null
    or has no letters, or there are no dictionaries, both labels are ``und`` and both scores are 0.
    """
    dictionaries = dict(dictionaries)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _build_compressor(content)
            for language, content in dictionaries.items()
        }
        prediction_type = pa.struct(
            [
                ("closest", pa.string()),
                ("margin", pa.float64()),
                ("confidence", pa.float64()),
            ]
        )
        for texts in batches:
            yield pa.array(
                [_predict_language(text.as_py(), compressors) for text in texts],
                prediction_type,
            )

    # Mark the UDF as nondeterministic so that filtering on its result does not compress every text twice.
    predictions = wrap_rows(
        docs,
        F.arrow_udf(predict_batches, _PREDICTION_SCHEMA)
        .asNondeterministic()(text_or_empty())
        .alias("guess"),
    )
    prediction = F.col("guess")
    return unwrap_rows(
        predictions,
        language=F.when(
            prediction["margin"] >= min_margin, prediction["closest"]
        ).otherwise(UNDETERMINED),
        **{name: prediction[name] for name in ("closest", "margin", "confidence")},
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase ``text``, split on ASCII digits, punctuation and whitespace, and surround words with single spaces."""
    return (
        b" "
        + b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
        + b" "
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that allows short matches, since languages often differ in syllable-length patterns."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        min_match=4,
        window_log=20,
        hash_log=17,
        chain_log=16,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    normalized = _normalize_text(text)
    blocks = [
        normalized[start : start + _BLOCK_BYTES]
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    (min_size, closest), *others = sorted(
        (sum(len(compressor.compress(block)) for block in blocks), language)
        for language, compressor in compressors.items()
    )
    odds_against = sum(
        math.exp((min_size - size) / _BYTES_PER_NAT) for size, _ in others
    )
    return (
        closest,
        1 - min_size / others[0][0] if others else 1.0,
        1 / (1 + odds_against),
    )
