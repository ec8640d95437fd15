"""Build validity periods (SCD Type 2) from timestamped state observations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.times import period_index


def build_state_periods(
    df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into versioned periods.

    ``time_col`` is a timestamp without time zone and must be unique per key. The result has the key,
    ``version_no``, the state columns, ``valid_from`` and ``valid_to``, which is null for the last period.

    Rows are partitioned by key and hour, so a frequently changing key is spread over many tasks.
    One summary row per hour then carries the state and version numbers across hour boundaries.
    """
    within_hour = Window.partitionBy(key, "hour").orderBy("valid_from")
    across_hours = Window.partitionBy(key).orderBy("hour")

    observations = df.select(
        key,
        period_index(F.col(time_col), timedelta(hours=1)).alias("hour"),
        F.col(time_col).alias("valid_from"),
        F.struct(*state_cols).alias("state"),
    )
    runs = (
        observations.withColumn(
            "repeats", F.col("state").eqNullSafe(F.lag("state").over(within_hour))
        )
        .filter(~F.col("repeats"))
        .withColumns(
            {
                "run_no": F.row_number().over(within_hour),
                "run_end": F.lead("valid_from").over(within_hour),
            }
        )
    )

    hourly_summary = runs.groupBy(key, "hour").agg(
        F.count("*").alias("runs"),
        F.min_by("state", "run_no").alias("opening"),
        F.max_by("state", "run_no").alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("run_end").alias("second_start"),
    )
    is_continuation = F.col("continues")
    new_period_count = F.col("runs") - is_continuation.cast("int")
    first_change = F.when(is_continuation, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    later_hours = (
        Window.partitionBy(key)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = hourly_summary.withColumn(
        "continues", F.col("opening").eqNullSafe(F.lag("closing").over(across_hours))
    ).select(
        key,
        "hour",
        "continues",
        (F.sum(new_period_count).over(across_hours) - F.col("runs")).alias(
            "numbered_before"
        ),
        F.min(first_change).over(later_hours).alias("next_change"),
    )

    return (
        runs.join(boundaries, [key, "hour"])
        .filter((F.col("run_no") > 1) | ~is_continuation)
        .select(
            key,
            (F.col("numbered_before") + F.col("run_no"))
            .cast("int")
            .alias("version_no"),
            "state.*",
            "valid_from",
            F.coalesce("run_end", "next_change").alias("valid_to"),
        )
    )
