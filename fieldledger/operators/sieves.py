"""Bitmap pre-filtering that keeps wide rows with no possible match out of a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most this many 64-bit rows regardless of key count, so it is safe to broadcast.
SIEVE_CELLS = 1 << 20


def split_by_bitmap_filter(
    rows: DataFrame, other: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``other`` on ``on``.

    Each key of ``other`` sets one bit, as in a single-hash Bloom filter. More keys mean more false positives.
    """
    key_hash = F.xxhash64(on)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(SIEVE_CELLS - 1)
    bit_mask = single_bit_mask(key_hash)
    bitmap = F.broadcast(
        other.groupBy(word_index.alias("_cell")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, might_match, "semi"), rows.join(
        bitmap, might_match, "anti"
    )


def single_bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of ``value``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
