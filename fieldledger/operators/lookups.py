"""Decode coded columns using a single long-format lookup table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join
from fieldledger.operators.sizes import fits_broadcast


def decode_columns(
    df: DataFrame, codes: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add the decoded ``value`` of each column in ``output_cols``, which maps coded columns to output names.

    ``codes`` has the columns ``column_name``, ``code`` and ``value``. Each column uses a separate left
    join: an unknown code gives null, and a duplicate code duplicates the row. The column's index is
    part of the join key, so all joins share one scan and one broadcast.
    """

    def build_join_key(column_index: Column, code_col: str) -> Column:
        return F.concat(column_index.cast("string"), F.lit(":"), code_col)

    lookup = codes.select(
        build_join_key(
            F.array_position(F.lit(list(output_cols)), F.col("column_name")), "code"
        ),
        "value",
    )
    join_keys = {
        f"_{column}_key": build_join_key(F.lit(index), column)
        for index, column in enumerate(output_cols, start=1)
    }
    decoded = df.withColumns(join_keys)
    join = (
        DataFrame.join if fits_broadcast(lookup) else partial(spread_join, like=decoded)
    )
    for key_col, output_col in zip(join_keys, output_cols.values()):
        decoded = join(decoded, lookup.toDF(key_col, output_col), key_col, "left")
    return decoded.drop(*join_keys)
