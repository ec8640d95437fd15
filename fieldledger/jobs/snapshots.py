"""Dated snapshots of the source relations, from which every report can be rerun."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.text import quoted
from fieldledger.programme import CLOSING_DATE
from fieldledger.sinks.bundles import Bundle, open_bundle, write_bundle
from fieldledger.sinks.datasets import ExportOptions
from fieldledger.sources import FrameSource, Source, SourceLike, open_source
from fieldledger.sources.schemas import REPORT_RELATIONS
from fieldledger.workspace import new_scratch_path

SNAPSHOT_TITLE = "Snapshot"


def write_snapshot(
    source: Source,
    folder: str,
    run_date: date,
    options: ExportOptions = ExportOptions(),
) -> Bundle:
    """Copy the six relations with all their columns, validating the written rows against those read."""
    relations = {relation: source.as_stored(relation) for relation in REPORT_RELATIONS}
    return write_bundle(
        source.spark, relations, folder, SNAPSHOT_TITLE, run_date, options
    )


def open_snapshot(spark: SparkSession, path: str) -> Source:
    """Open the completed snapshot at ``path`` as a report source."""
    datasets = open_bundle(spark, path).datasets
    return FrameSource(
        spark, {relation: dataset.read() for relation, dataset in datasets.items()}
    )


def source_snapshot_extract(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    run_date: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Write the snapshot for ``run_date`` and return its profile, with one row per relation and column."""
    snapshot = write_snapshot(
        open_source(spark, source),
        folder or new_scratch_path(spark, "snapshot"),
        run_date,
        options,
    )
    profile_dfs = (
        _profile_columns(dataset.read(), relation)
        for relation, dataset in snapshot.datasets.items()
    )
    return reduce(DataFrame.union, profile_dfs)


def _profile_columns(df: DataFrame, relation: str) -> DataFrame:
    def build_profile(position: int, name: str, dtype: str) -> Column:
        text_length = (
            F.zeroifnull(F.sum(F.length(quoted(name))))
            if dtype == "string"
            else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(quoted(name))).alias("null_count"),
            text_length.alias("text_length"),
        )

    profiles = F.array(
        *(
            build_profile(position, *column)
            for position, column in enumerate(df.dtypes, start=1)
        )
    )
    return df.agg(profiles.alias("profiles")).select(
        F.lit(relation).alias("relation_name"), F.inline("profiles")
    )
