"""Reports that analysts maintain as SQL files; adding one requires no Python changes."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldledger.plans.codes import code_labels
from fieldledger.plans.links import attendance, memberships
from fieldledger.plans.reports.activities import activity_report
from fieldledger.plans.reports.listing import beneficiary_report
from fieldledger.sources import SourceLike, open_source
from fieldledger.sources.named_sql import View, load_sql, run_sql

BUILT_IN_REPORTS_DIR = Path(__file__).with_name("named")

# Views that SQL files can query alongside the source tables, to avoid duplicating business logic.
VIEWS: dict[str, View] = {
    "activity_report": lambda source: activity_report(source.spark, source),
    "beneficiary_report": lambda source: beneficiary_report(source.spark, source),
    "attendance_ids": attendance,
    "membership_ids": memberships,
    "code_labels": code_labels,
}


def run_named_report(
    spark: SparkSession,
    source: SourceLike,
    name: str = "group_roster",
    reports_dir: str | os.PathLike = BUILT_IN_REPORTS_DIR,
    postgresql: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run ``<reports_dir>/<name>.sql``. Defaults to the roster of group members and officers."""
    return run_sql(
        open_source(spark, source),
        load_sql(name, reports_dir),
        VIEWS,
        postgresql,
        strict,
    )
