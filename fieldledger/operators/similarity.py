"""Find all near-duplicate string pairs within a block, without an all-pairs comparison.

Strings at most two edits apart share a signature, so candidates come from an equi-join and are
verified by the edit distance of the full strings. Neither signature scheme has false negatives:

* *segments*: split one string into three, and one segment appears unchanged at nearly the same
  position in the other (Li, Deng, Wang and Feng, "Pass-Join", 2011). This gives few signatures,
  but in a large block many unrelated strings share a segment, such as a family name.
* *deletions*: both strings become equal when up to two characters are deleted from each. This gives
  about length squared / 2 signatures, but only similar strings share one, so it suits large blocks.

Long strings in a large block would have too many deletion variants, so they use segments too. If a
segment is itself skewed, its strings form a sub-block, which is searched recursively on their
remainders: similar strings stay similar when a shared segment is removed from both.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join, spread_many_to_many
from fieldledger.operators.sizes import get_shuffle_partitions
from fieldledger.workspace import materialize, materialize_and_count

MAX_EDITS = 2
CROWDED_BLOCK = 64

# Length limits for deletion signatures: for a full string in a large block, and for its remainder after a split.
SHORT_TEXT, SHORT_REST = 32, 8

_SPELLING_COLUMNS = ["spelling", "block", "text"]


def find_near_duplicate_pairs(records: DataFrame) -> DataFrame:
    """Find id pairs in ``records`` (``id``, ``block``, ``text``) with similar text in the same block.

    Returns ``id_a`` < ``id_b`` and their minimum edit ``distance``, which is at most ``MAX_EDITS``.
    """
    records = materialize(records.select("id", "block", "text").dropna().distinct())
    blocks = (
        records.groupBy("block")
        .agg(F.count("*").alias("block_size"))
        .filter(F.col("block_size") > 1)
    )
    spelling_hash = F.sha2(F.to_json(F.struct("block", "text")), 256).alias("spelling")
    candidates = materialize(
        spread_join(records, blocks, "block").select("*", spelling_hash)
    )

    similar_spellings = materialize(
        _find_similar_spellings(candidates.drop("id").distinct())
    )
    ids_by_spelling = candidates.select("spelling", "id")
    matches = spread_many_to_many(
        ids_by_spelling, similar_spellings, "spelling"
    ).select(F.col("other_spelling").alias("spelling"), "id", "distance")
    matches = matches.union(ids_by_spelling.withColumn("distance", F.lit(0)))
    pairs = spread_many_to_many(
        matches, ids_by_spelling.withColumnRenamed("id", "other_id"), "spelling"
    )
    return (
        pairs.filter(F.col("id") != F.col("other_id"))
        .groupBy(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return pairs of different spellings in the same block that are at most ``MAX_EDITS`` apart."""
    is_large_block = (F.col("block_size") > CROWDED_BLOCK).alias("crowded")
    entries = spellings.select(
        *_SPELLING_COLUMNS,
        F.xxhash64("block").alias("scope"),
        F.col("text").alias("rest"),
        is_large_block,
    )
    levels = [entries.withColumn("short", F.lit(SHORT_TEXT))]
    hot_signatures = []
    while (split_result := _split_skewed_segments(levels[-1])) is not None:
        hot_signatures.append(split_result[0])
        levels.append(split_result[1])

    remainder = F.col("rest")
    is_large_block = F.col("crowded")
    # The length ranges overlap so that any two similar strings share a signature scheme.
    use_deletions = is_large_block & (F.length(remainder) <= F.col("short") + MAX_EDITS)
    use_segments = ~is_large_block | (F.length(remainder) > F.col("short"))

    # Rows are exploded below, so balance partitions by row count rather than by current size.
    entries = reduce(DataFrame.unionByName, levels).repartition(
        get_shuffle_partitions(spellings.sparkSession), "spelling"
    )

    def explode_signatures(segments: Column) -> DataFrame:
        signatures = F.concat(
            F.when(use_deletions, _deletion_hashes(remainder)).otherwise(F.array()),
            F.when(use_segments, segments["content"]).otherwise(F.array()),
        )
        exploded = entries.select(
            *_SPELLING_COLUMNS, "scope", F.explode(signatures).alias("signature")
        )
        scoped = exploded.select(
            *_SPELLING_COLUMNS, F.xxhash64("scope", "signature").alias("signature")
        )
        return (
            scoped.join(
                reduce(DataFrame.union, hot_signatures), "signature", "anti"
            ).select(scoped.columns)
            if hot_signatures
            else scoped
        )

    probe_df = explode_signatures(_probe_segments(remainder))
    index_df = explode_signatures(_index_segments(remainder)).toDF(
        "other_spelling", "other_block", "other_text", "signature"
    )
    text = F.col("text")
    other_text = F.col("other_text")
    length = F.length(text)
    other_length = F.length(other_text)
    return (
        probe_df.join(index_df.hint("merge"), "signature")
        .filter(F.col("block") == F.col("other_block"))
        .filter(
            (length > other_length) | ((length == other_length) & (text > other_text))
        )
        .select(
            "spelling",
            "other_spelling",
            F.levenshtein(text, other_text, MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _split_skewed_segments(entries: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Return the signatures shared by too many long strings and the sub-block entries that replace them, or None.

    Each new entry's ``rest`` excludes the segment, and any prefix and suffix common to its sub-block (``scope``).
    """
    remainder = F.col("rest")
    segment = F.col("segment")
    long_entries = entries.filter(
        F.col("crowded") & (F.length(remainder) > F.col("short"))
    )
    segmented = long_entries.withColumn(
        "segment", F.explode(_probe_segments(remainder))
    ).select(
        *_SPELLING_COLUMNS,
        F.xxhash64("scope", segment["content"]).alias("scope"),
        F.overlay(remainder, F.lit(""), segment["start"], segment["length"]).alias(
            "rest"
        ),
        segment["own"].alias("own"),
    )
    min_length = F.min(F.length(remainder))
    prefix_length = _common_prefix_length(remainder)
    suffix_length = F.least(
        _common_prefix_length(F.reverse(remainder)), min_length - prefix_length
    )
    affix_lengths = prefix_length.alias("beginning"), suffix_length.alias("ending")
    sub_blocks = segmented.groupBy("scope").agg(
        F.count("*").alias("size"), F.bool_or("own").alias("owned"), *affix_lengths
    )
    sub_blocks, count = materialize_and_count(
        sub_blocks.filter(F.col("size") > CROWDED_BLOCK)
    )
    if not count:
        return None
    trimmed = F.substring(
        remainder,
        F.col("beginning") + 1,
        F.length(remainder) - F.col("beginning") - F.col("ending"),
    )
    # A probe segment that is not an index segment of any string cannot produce a pair.
    sub_entries = spread_join(segmented, sub_blocks.filter("owned"), "scope").select(
        *_SPELLING_COLUMNS, "scope", trimmed.alias("rest")
    )
    sub_entries = materialize(sub_entries.distinct()).withColumns(
        {"crowded": F.lit(True), "short": F.lit(SHORT_REST)}
    )
    return sub_blocks.select(F.col("scope").alias("signature")), sub_entries


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length; comparing its min and max strings is enough."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""),
        F.split(F.max(text), ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _deletion_hashes(text: Column) -> Column:
    """Hash each variant of ``text`` with up to two characters deleted; deleting past the end is a no-op."""
    length = F.length(text)

    def delete_char(value: Column, position: Column) -> Column:
        return F.overlay(value, F.lit(""), position, 1)

    def hash_variants(first_pos: Column) -> Column:
        positions = F.sequence(first_pos, F.greatest(first_pos, length))
        return F.transform(
            positions,
            lambda second_pos: F.xxhash64(
                delete_char(delete_char(text, first_pos), second_pos)
            ),
        )

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), length + 1), hash_variants))
    )


def _index_segments(text: Column) -> Column:
    return _segments(
        text, [(0, segment_index, 0) for segment_index in range(MAX_EDITS + 1)]
    )


def _probe_segments(text: Column) -> Column:
    """Return the substrings of ``text`` that could match a segment of a string up to ``MAX_EDITS`` shorter.

    At least one unchanged segment has at most one edit per segment before it and one per segment
    after it, which bounds its shift relative to either end.
    """
    return _segments(
        text,
        [
            (length_diff, segment_index, shift)
            for length_diff in range(MAX_EDITS + 1)
            for segment_index in range(MAX_EDITS + 1)
            for shift in range(-segment_index, segment_index + 1)
            if abs(length_diff - shift) <= MAX_EDITS - segment_index
        ],
    )


def _segments(text: Column, specs: list[tuple[int, int, int]]) -> Column:
    def build_segment(spec: Column) -> Column:
        indexed_length = F.length(text) - spec[0]
        segment_index = spec[1]
        shift = spec[2]
        start, end = (
            (indexed_length * boundary / (MAX_EDITS + 1)).cast("int")
            for boundary in (segment_index, segment_index + 1)
        )
        position, length = start + shift + 1, end - start
        content_hash = F.xxhash64(
            indexed_length, segment_index, F.substring(text, position, length)
        )
        is_index_segment = (spec[0] == 0) & (shift == 0)
        return F.struct(
            content_hash.alias("content"),
            position.alias("start"),
            length.alias("length"),
            is_index_segment.alias("own"),
        )

    return F.transform(F.lit([list(spec) for spec in specs]), build_segment)
