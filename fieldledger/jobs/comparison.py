"""Change detection between two dated exports of the activity report."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.jobs.exports import ACTIVITY_TITLE
from fieldledger.plans.activities.edits import get_current_activities
from fieldledger.plans.links import existed_as_of
from fieldledger.plans.reports.activities import activity_report, reported_counts
from fieldledger.programme import CLOSING_DATE, YEAR_END
from fieldledger.running import run_concurrently
from fieldledger.sinks.datasets import ExportOptions, format_dated_name, write_dataset
from fieldledger.sources import FrameSource, Source, SourceLike, open_source
from fieldledger.sources.schemas import ACTIVITY_COLUMNS
from fieldledger.workspace import new_scratch_path, short_lived_copy


def export_day_diff(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
    year_end: date = YEAR_END,
) -> DataFrame:
    """Export the report as of ``year_end`` and as of ``day``, and list the activities that differ.

    The earlier export excludes edits and attendance entered after ``year_end``.
    """
    if day <= year_end:
        raise ValueError("the later export must be dated after the end of the year")
    source, folder = open_source(spark, source), folder or new_scratch_path(
        spark, "export"
    )
    table_overrides = {
        year_end: {
            "project_members": source.table("project_members").filter(
                existed_as_of(year_end)
            )
        },
        day: {"project_activity": get_current_activities(source)},
    }
    sources = {
        as_of: FrameSource(spark, tables, source)
        for as_of, tables in table_overrides.items()
    }
    with _materialize_daily_counts(sources, like=source) as counts:
        reports = {
            as_of: activity_report(spark, src, counts[as_of], like=source)
            for as_of, src in sources.items()
        }
        writes = [
            partial(
                write_dataset,
                reports[as_of],
                folder,
                format_dated_name(ACTIVITY_TITLE, as_of),
                options,
            )
            for as_of in reports
        ]
        before, after = run_concurrently(spark, writes)
    return compare_exports(before.read(), after.read())


def compare_exports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per activity that was ``added`` or ``removed``, or differs in ``details``, ``members`` or ``both``.

    Rows are compared by SHA-256 digest to avoid shuffling the XML forms.
    """
    row_json = F.to_json(
        F.struct(*ACTIVITY_COLUMNS),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )

    def hash_rows(df: DataFrame, members_col: str) -> DataFrame:
        return df.select("id", F.sha2(row_json, 256), "total_members").toDF(
            "activity_id", "digest", members_col
        )

    def build_member_aggs() -> list[Column]:
        return [F.max(name).alias(name) for name in ("members_before", "members_after")]

    old_count = F.col("members_before")
    new_count = F.col("members_after")
    diff_df = (
        hash_rows(before_df, "members_before")
        .unionByName(hash_rows(after_df, "members_after"), allowMissingColumns=True)
        .groupBy("activity_id", "digest")
        .agg(*build_member_aggs())
        .groupBy("activity_id")
        .agg(
            *build_member_aggs(),
            F.bool_or(old_count.isNull() | new_count.isNull()).alias("rows_differ")
        )
    )
    change_kind = (
        F.when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .when(F.col("rows_differ") & (old_count != new_count), "both")
        .when(F.col("rows_differ"), "details")
        .when(old_count != new_count, "members")
    )
    return diff_df.select(
        "activity_id", change_kind.alias("change_kind"), old_count, new_count
    ).dropna(subset="change_kind")


@contextmanager
def _materialize_daily_counts(
    sources: Mapping[date, Source], like: Source
) -> Iterator[dict[date, DataFrame]]:
    """Materialize each day's ``reported_counts`` for the duration of a ``with`` block.

    All days are computed in one plan with the hot keys of ``like``, so they share the beneficiary scan and shuffles.
    """
    # With a top-level ``id`` column, the union would process one partition from every day in the same task.
    daily_counts = [
        reported_counts(source, like).select(
            F.lit(as_of).alias("day"), F.struct("*").alias("counts")
        )
        for as_of, source in sources.items()
    ]
    with short_lived_copy(reduce(DataFrame.union, daily_counts)) as materialized_df:
        yield {
            as_of: materialized_df.filter(F.col("day") == as_of).select("counts.*")
            for as_of in sources
        }
