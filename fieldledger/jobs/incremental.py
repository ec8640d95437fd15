"""Incrementally update the activity report's counts from new attendance rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join
from fieldledger.operators.rollup import add_stored_counts, count_flags, rollup_pairs
from fieldledger.plans.links import read_activity_ids, existed_as_of, read_attendance
from fieldledger.plans.people import MEMBER_COUNT_COLUMNS, build_member_flags
from fieldledger.programme import YEAR_END
from fieldledger.sinks.tables import KeyedLog, KeyedTable
from fieldledger.sources import FrameSource, Source, SourceLike, open_source
from fieldledger.workspace import new_scratch_path, short_lived_copy

PAIR_COLUMNS = ["activity_id", "member_id"]


class ActivityCountStore:
    """The six member counts per activity, persisted in ``folder``.

    Distinct counts are not additive, but counts of members who are new to an activity are. The store
    therefore also tracks each member's flags and every (activity, member) pair it has processed. An
    update reads only the buckets of the affected members and activities. Members and activities may
    be registered after they first appear in the attendance data.

    Each commit of the counts records the versions of the other two tables, so an interrupted update has
    no visible effect and is safe to retry.
    """

    def __init__(self, source: Source, folder: str):
        self.source, self.folder = source, folder
        self.table = KeyedTable(source.spark, f"{folder}/counts", ["activity_id"])

    def read(self, updates: int = 1) -> DataFrame:
        """Return counts for existing activities; ``changed`` flags rows upserted in the last ``updates`` commits."""
        counts_df = self.table.read().join(
            read_activity_ids(self.source).distinct(), "activity_id", "semi"
        )
        is_changed = F.col("changed_in") > self.table.version - updates
        return counts_df.select(
            "activity_id", *MEMBER_COUNT_COLUMNS, is_changed.alias("changed")
        )

    def refresh(self, attendance_df: DataFrame) -> None:
        """Ingest ``project_members`` rows. Previously ingested rows have no effect."""
        pairs_df = (
            read_attendance(attendance_df)
            .select(*PAIR_COLUMNS)
            .dropna(subset="activity_id")
            .distinct()
        )
        if not self.table.version:
            self.add(pairs_df)
            return
        with short_lived_copy(pairs_df) as incoming_df:
            self.add(
                incoming_df.join(
                    self._pairs().read_for(incoming_df), PAIR_COLUMNS, "anti"
                )
            )

    def add(self, new_pairs_df: DataFrame, **notes) -> None:
        """Add (activity, member) pairs to the counts. The pairs must be distinct and not previously added.

        The first call also loads the members registered in the source.
        """
        member_table = self._members()
        pair_log = self._pairs()
        if not member_table.version:
            member_table.replace(build_member_flags(self.source))
        new_pairs_df = pair_log.upsert(new_pairs_df)
        delta_df = rollup_pairs(
            new_pairs_df,
            ["activity_id"],
            "member_id",
            member_table.read_for(new_pairs_df),
        )
        self._raise_counts(
            delta_df,
            new_pairs_df,
            members=member_table.version,
            pairs=pair_log.version,
            **notes,
        )

    def register(self, beneficiary_df: DataFrame) -> None:
        """Ingest ``beneficiary`` rows and update the counts of activities those members already appear in.

        As in the report, a flag is set for an id if any of its rows sets it, so previously ingested rows
        have no effect. Rows cannot be retracted; create a new store after correcting registrations.
        """
        if not self.table.version:
            self.add(
                self.source.spark.createDataFrame(
                    [], ", ".join(f"{name} bigint" for name in PAIR_COLUMNS)
                )
            )
        member_table = self._members()
        flags_df = build_member_flags(
            FrameSource(self.source.spark, {"beneficiary": beneficiary_df})
        ).fillna(False)
        stored_df = member_table.read_for(flags_df).select(
            "member_id", F.struct(*MEMBER_COUNT_COLUMNS).alias("known")
        )
        was_set = {
            name: F.col("known")[name].eqNullSafe(True) for name in MEMBER_COUNT_COLUMNS
        }
        new_flags = [
            (F.col(name) & ~was_set[name]).alias(name) for name in MEMBER_COUNT_COLUMNS
        ]
        diff_df = flags_df.join(stored_df, "member_id", "left").filter(
            F.greatest(*new_flags)
        )
        with short_lived_copy(diff_df) as diff_df:
            member_table.upsert(
                diff_df.withColumns(
                    {col: F.col(col) | was_set[col] for col in MEMBER_COUNT_COLUMNS}
                )
            )
            pairs_df = spread_join(
                self._pairs().read_for(diff_df),
                diff_df.select("member_id", *new_flags),
                "member_id",
            )
            with short_lived_copy(
                pairs_df.groupBy("activity_id").agg(*count_flags(MEMBER_COUNT_COLUMNS))
            ) as delta_df:
                self._raise_counts(delta_df, delta_df, members=member_table.version)

    def _members(self) -> KeyedTable:
        as_of = self.table.notes.get("members", 0)
        return KeyedTable(
            self.source.spark, f"{self.folder}/members", ["member_id"], as_of=as_of
        )

    def _pairs(self) -> KeyedLog:
        as_of = self.table.notes.get("pairs", 0)
        return KeyedLog(
            self.source.spark, f"{self.folder}/pairs", ["member_id"], as_of=as_of
        )

    def _raise_counts(self, delta_df: DataFrame, keys_df: DataFrame, **notes) -> None:
        delta_df = delta_df.withColumn("gained", F.greatest(*MEMBER_COUNT_COLUMNS) > 0)
        totals_df = add_stored_counts(
            delta_df,
            self.table.read_for(keys_df),
            ["activity_id"],
            MEMBER_COUNT_COLUMNS,
        )
        upsert_df = totals_df.filter(F.col("gained") | ~F.col("was_stored")).select(
            "activity_id", *MEMBER_COUNT_COLUMNS
        )
        self.table.upsert(
            upsert_df.withColumn("changed_in", F.lit(self.table.version + 1)), **notes
        )


def activity_report_incremental(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    since: date = YEAR_END.replace(day=1),
) -> DataFrame:
    """Refresh the counts in ``folder`` with attendance entered on or after ``since``.

    A new store is first backfilled with rows that were entered earlier or have no timestamp. An existing
    store first ingests any newly registered members.
    """
    source = open_source(spark, source)
    store = ActivityCountStore(source, folder or new_scratch_path(spark, "counts"))
    attendance_df = source.table("project_members")
    is_historical = existed_as_of(since - timedelta(days=1))
    is_initial_load = not store.table.version
    if is_initial_load:
        store.refresh(attendance_df.filter(is_historical))
    else:
        store.register(source.table("beneficiary"))
    store.refresh(attendance_df.filter(~is_historical))
    return store.read(updates=1 if is_initial_load else 2)
