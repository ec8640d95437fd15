"""A resumable beneficiary listing export and a recovery drill that verifies it."""

from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.errors import LedgerError, IncompleteOutputError
from fieldledger.jobs.exports import BENEFICIARY_TITLE
from fieldledger.plans.reports.listing import beneficiary_report
from fieldledger.programme import CLOSING_DATE
from fieldledger.sinks.datasets import (
    Dataset,
    ExportOptions,
    format_dated_name,
    open_dataset,
    write_dataset_in_sections,
)
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import new_scratch_path

_LISTING_RELATIONS = (
    "beneficiary",
    "group_register",
    "groups_members",
    "xform_extracted",
)


class ExportStopped(LedgerError):
    """Raised from ``on_section`` to interrupt an export at a resumable checkpoint."""


def resumable_beneficiary_export(
    spark: SparkSession,
    source: SourceLike,
    folder: str,
    day: date,
    options: ExportOptions = ExportOptions(),
    sections: int = 3,
    on_section: Callable[[int, int], None] | None = None,
) -> Dataset:
    """Export the listing in sections. A rerun after an interruption writes only the missing sections.

    If the source has changed, the export restarts from the beginning so it never mixes source versions.
    """
    source = open_source(spark, source)
    report_df = beneficiary_report(spark, source)
    dataset_name = format_dated_name(BENEFICIARY_TITLE, day)
    fingerprint = options.retry.run(partial(source.fingerprint, *_LISTING_RELATIONS))
    return write_dataset_in_sections(
        report_df,
        folder,
        dataset_name,
        "id",
        sections,
        fingerprint,
        options,
        on_section,
    )


def restart_drill(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Interrupt the export after its first section, resume it, and return the stored row count per id.

    Run this against new storage before relying on resumable exports there.
    """
    folder = folder or new_scratch_path(spark, "export")
    run_export = partial(
        resumable_beneficiary_export,
        spark,
        open_source(spark, source),
        folder,
        day,
        options,
    )

    def interrupt_export(section: int, row_count: int) -> None:
        raise ExportStopped(f"stopped after section {section} with {row_count} rows")

    def get_manifest_files() -> set[str] | None:
        """Return the manifest's file paths, which are unique to each run, or None if the export is incomplete."""
        with suppress(IncompleteOutputError):
            return set(
                open_dataset(spark, folder, format_dated_name(BENEFICIARY_TITLE, day))
                .manifest()
                .inputFiles()
            )

    initial_manifest_files = get_manifest_files()
    with suppress(ExportStopped):
        run_export(on_section=interrupt_export)
    if get_manifest_files() != initial_manifest_files:
        raise LedgerError(f"the stopped export in {folder} passes for a finished one")
    return run_export().read().groupBy("id").agg(F.count("*").alias("row_count"))
