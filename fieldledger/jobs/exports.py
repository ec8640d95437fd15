"""Dated, chunked exports of individual reports. A rerun overwrites only the export for the same date."""

import os
from datetime import date
from functools import partial, reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.errors import IncompleteOutputError, MalformedValueError
from fieldledger.functions.integers import to_integer
from fieldledger.operators.ordering import with_global_position
from fieldledger.plans.audits.code_list import malformed_labels_in_use
from fieldledger.plans.audits.keys import unreadable_rows
from fieldledger.plans.reports.activities import activity_report, reported_counts
from fieldledger.plans.reports.by_name import BUILT_IN_REPORTS_DIR, run_named_report
from fieldledger.plans.reports.listing import beneficiary_report
from fieldledger.plans.reports.registers import (
    attendance_register,
    deidentified_beneficiaries,
)
from fieldledger.programme import CLOSING_DATE
from fieldledger.running import run_concurrently
from fieldledger.sinks.datasets import (
    Dataset,
    ExportOptions,
    format_dated_name,
    open_dataset,
    list_dataset_dates,
    write_dataset,
)
from fieldledger.sinks.formats import CSV, XLSX
from fieldledger.sources import Source, SourceLike, open_source
from fieldledger.workspace import Scratch, Materializer, new_scratch_path

# Dataset titles for the two daily report exports.
BENEFICIARY_TITLE = "Beneficiary"
ACTIVITY_TITLE = "Project_activity"

# Relations with string columns that the activity report parses as integers.
_PARSED_RELATIONS = ("project_members", "beneficiary")


def activity_report_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
    strict: bool = False,
    share: Materializer | None = None,
) -> DataFrame:
    """Export the activity report, newest first across its chunks.

    Rows with an unparseable uid or age are copied to the ``Rejected_<relation>`` datasets. If
    ``strict``, they fail the job before anything is written.

    Exports given the same ``share`` from ``shared_copies`` compute the member counts and rejected rows
    only once, provided their sources have the same attendance and registrations.
    """
    source = open_source(spark, source)
    folder = folder or new_scratch_path(spark, "export")
    counts_df = share(reported_counts(source)) if share else None
    export_report = partial(
        _export,
        activity_report(spark, source, counts_df),
        ACTIVITY_TITLE,
        folder,
        day,
        options,
    )
    if strict:
        validate_integers(source)
        return export_report()
    return run_concurrently(
        spark,
        [export_report, partial(export_rejects, source, folder, day, options, share)],
    )[0]


def export_rejects(
    source: Source,
    folder: str,
    day: date,
    options: ExportOptions = ExportOptions(),
    share: Materializer | None = None,
) -> list[Dataset]:
    """Copy rows whose uid or age the activity report cannot parse to the ``Rejected_<relation>`` datasets."""

    def write_rejects(relation: str) -> Dataset:
        df = unreadable_rows(source, relation)
        return write_dataset(
            share(df) if share else df,
            folder,
            format_dated_name(f"Rejected_{relation}", day),
            options,
        )

    return run_concurrently(
        source.spark,
        [partial(write_rejects, relation) for relation in _PARSED_RELATIONS],
    )


def beneficiary_report_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
    strict: bool = False,
) -> DataFrame:
    """Export the beneficiary listing. A malformed label is left blank, or fails the job if ``strict``."""
    source = open_source(spark, source)
    if strict:
        validate_labels(source)
    return _export(
        beneficiary_report(spark, source), BENEFICIARY_TITLE, folder, day, options
    )


def activity_workbook_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
) -> DataFrame:
    """Export the activity report as XLSX workbooks without truncating long forms."""
    return _export(
        activity_report(spark, source), ACTIVITY_TITLE, folder, day, ExportOptions(XLSX)
    )


def beneficiary_workbook_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
) -> DataFrame:
    """Export the listing as XLSX workbooks, preserving leading zeros in ids and never treating names as formulas."""
    return _export(
        beneficiary_report(spark, source),
        BENEFICIARY_TITLE,
        folder,
        day,
        ExportOptions(XLSX),
    )


def named_report_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
    name: str = "group_roster",
    reports: str | os.PathLike = BUILT_IN_REPORTS_DIR,
    postgresql: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Export the report in ``<reports>/<name>.sql``; nothing is written if the name or a relation is unknown.

    With ``postgresql``, the file is parsed in the source database's SQL dialect. A value that cannot be
    cast is exported as null or, if ``strict``, fails the job without publishing any output.
    """
    report_df = run_named_report(spark, source, name, reports, postgresql, strict)
    if not strict:
        return _export(report_df, name, folder, day, options)
    with Scratch() as scratch:
        try:
            validated_df = scratch.copy(report_df)
        except PySparkException as exc:
            if exc.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise MalformedValueError(
                f"{name}: {exc.getMessageParameters()['errorMessage']}"
            ) from exc
        return _export(validated_df, name, folder, day, options)


def officer_contacts_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
    strict: bool = False,
) -> DataFrame:
    """Export the contact list of group officers from its PostgreSQL-dialect SQL file.

    The export keeps the SQL file's column headers; the returned DataFrame uses snake_case names. If
    ``strict``, an officer's unparseable age or malformed education label fails the job.
    """
    exported_df = named_report_export(
        spark,
        source,
        folder,
        day,
        options,
        "officer_contacts",
        postgresql=True,
        strict=strict,
    )
    person_columns = (
        "full_name",
        "fathersname",
        "age_years",
        "education_english",
        "b_mobile_number",
    )
    return exported_df.toDF(
        "member_uid",
        "group_name",
        *person_columns,
        "is_president",
        "is_cashier",
        "is_secretary",
    )


def beneficiary_shareable_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export the de-identified beneficiary list, with no names and no full national ids or phone numbers."""
    return _export(
        deidentified_beneficiaries(spark, source),
        "Beneficiary_shareable",
        folder,
        day,
        options,
    )


def beneficiary_text_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(CSV),
) -> DataFrame:
    """Export the beneficiary table as compressed CSV that round-trips losslessly."""
    return _export(
        open_source(spark, source).table("beneficiary"),
        "Beneficiary_records",
        folder,
        day,
        options,
    )


def district_attendance_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export the attendance register with names, partitioned by district, for field offices to review.

    Rows are not repartitioned by district first, because the largest district would end up in a single skewed task.
    """
    return _export(
        attendance_register(spark, source),
        "District_attendance",
        folder,
        day,
        options,
        "district_id",
    )


def attendance_chunk_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export all attendance rows, newest activity first, in numbered fixed-size chunks.

    Rows without a parseable activity id sort first. Returns the offset and id range of each written chunk.
    """
    attendance_df = open_source(spark, source).table("project_members")
    attendance_df = attendance_df.withColumn(
        "activity_id", to_integer(F.col("project_uid"))
    )
    numbered_df = with_global_position(
        attendance_df, [F.desc_nulls_first("activity_id")], "row_no"
    )
    chunked_df = numbered_df.withColumn(
        "chunk_no", F.expr(f"row_no div {options.chunk_rows} + 1")
    )
    file_per_chunk_df = chunked_df.repartition("chunk_no").sortWithinPartitions(
        "chunk_no", "row_no"
    )
    exported_df = _export(
        file_per_chunk_df, "Attendance", folder, day, options, "chunk_no"
    )
    return exported_df.groupBy("chunk_no").agg(
        F.min("row_no").alias("start_row"),
        F.count("*").alias("row_count"),
        F.min_by("activity_id", "row_no").alias("first_id"),
        F.max_by("activity_id", "row_no").alias("last_id"),
    )


def read_stored_exports(spark: SparkSession, folder: str, title: str) -> DataFrame:
    """Union all completed exports of ``title`` in ``folder``, adding an ``export_date`` column."""
    export_dfs = [
        open_dataset(spark, folder, format_dated_name(title, day))
        .read()
        .select(F.lit(day).alias("export_date"), "*")
        for day in list_dataset_dates(spark, folder, title)
    ]
    if not export_dfs:
        raise IncompleteOutputError(f"{folder} holds no finished export of {title}")
    return reduce(DataFrame.unionByName, export_dfs)


def validate_integers(source: Source) -> None:
    """Raise if a uid or age used by the activity report cannot be parsed as an integer."""
    for relation in _PARSED_RELATIONS:
        bad_row = unreadable_rows(source, relation).select("unreadable_columns").first()
        if bad_row:
            raise MalformedValueError(
                f"{relation} holds text that is no integer in {bad_row[0]}; see uncastable_values"
            )


def validate_labels(source: Source) -> None:
    """Raise if a malformed label would leave an answer blank in the listing."""
    bad_row = malformed_labels_in_use(source.spark, source).first()
    if bad_row:
        raise MalformedValueError(
            f"the label of {bad_row.column_name} {bad_row.code!r} is no JSON; see label_json_audit"
        )


def _export(
    rows: DataFrame,
    title: str,
    folder: str | None,
    day: date,
    options: ExportOptions,
    *by: str,
) -> DataFrame:
    folder = folder or new_scratch_path(rows.sparkSession, "export")
    return write_dataset(
        rows, folder, format_dated_name(title, day), options, by
    ).read()
