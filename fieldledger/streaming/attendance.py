"""Streaming jobs for attendance data. Results are independent of row order and micro-batch boundaries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger import storage
from fieldledger.functions.integers import to_integer
from fieldledger.functions.text import concat_matching_names
from fieldledger.functions.times import period_index
from fieldledger.jobs.incremental import PAIR_COLUMNS, ActivityCountStore
from fieldledger.operators.joins import (
    PROBE_FRACTION,
    find_hot_keys,
    join_null_safe,
    salt_bucket_count,
    spread_join,
)
from fieldledger.operators.packing import pack_rows, thin_out, unpack_rows
from fieldledger.operators.rollup import add_stored_counts, expand_grouping_sets
from fieldledger.operators.sizes import inputs_fit_broadcast
from fieldledger.plans.links import get_activity_dimensions, read_attendance
from fieldledger.sinks.tables import KeyedLog, KeyedTable
from fieldledger.sources import Source, SourceLike, open_source
from fieldledger.streaming.runner import (
    Pace,
    arrived,
    read_relation_stream,
    sightings,
    start_append_stream,
    start_upsert_stream,
    get_state_partition_count,
    await_queries,
)
from fieldledger.workspace import new_scratch_path, short_lived_copy

# Attendance counts as prompt if entered between one day before and one week after its activity is created.
PROMPT_BEFORE = timedelta(hours=24)
PROMPT_AFTER = timedelta(hours=168)

_DAILY_METRICS = ["listed_rows", "activities", "listed_members"]

# Width of the time buckets that partition an activity's state. Changing it invalidates existing checkpoints.
_TIME_BUCKET_DURATION = timedelta(days=32)

# Salt bucket counts for checkpoints that were written without salt metadata.
_FALLBACK_SALT_COUNTS = {"usual": 4, "hot": {}}


def stream_attendance_ingest(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table deduplicated by activity and member, with first and last listing times and a listing count.

    Rows where either ID is invalid are written unchanged to ``folder/quarantine``, with a ``reason`` column.
    """
    folder = folder or new_scratch_path(spark, "attendance")
    raw_df = read_relation_stream(open_source(spark, source), "project_members", pace)

    reason = concat_matching_names(
        {
            f"unusable_{uid}": to_integer(F.col(uid)).isNull()
            for uid in ("project_uid", "member_uid")
        }
    )
    rejected_df = raw_df.withColumn("reason", reason).filter(F.col("reason") != "")
    attendance_df = (
        read_attendance(raw_df)
        .dropna(subset=PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
            F.count("*").alias("times_listed"),
        )
    )

    clean_table = KeyedTable(spark, f"{folder}/clean", PAIR_COLUMNS)

    def upsert_pairs(pairs_df: DataFrame, **metadata) -> None:
        clean_table.upsert(
            pairs_df, key_partitions=pairs_df.rdd.getNumPartitions(), **metadata
        )

    await_queries(
        start_upsert_stream(clean_table, attendance_df, upsert_pairs, pace),
        start_append_stream(f"{folder}/quarantine", rejected_df, pace),
    )
    return clean_table.read()


def stream_activity_counts(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the activity report's six member counts, counting each member when first listed for an activity.

    Beneficiaries registered since the stream last started are picked up on restart.
    """
    source = open_source(spark, source)
    count_store = ActivityCountStore(
        source, folder or new_scratch_path(spark, "counts")
    )
    if count_store.table.version:
        count_store.register(source.table("beneficiary"))
    attendance_df = read_attendance(
        read_relation_stream(source, "project_members", pace)
    ).dropna(subset="activity_id")

    def count_new_pairs(pairs_df: DataFrame, **metadata) -> None:
        count_store.add(pairs_df.filter("is_new").select(*PAIR_COLUMNS), **metadata)

    await_queries(
        start_upsert_stream(
            count_store.table,
            sightings(attendance_df, PAIR_COLUMNS),
            count_new_pairs,
            pace,
        )
    )
    return count_store.read().drop("changed")


def stream_daily_attendance(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily counts of rows, distinct activities and distinct members per district.

    Late-arriving rows count towards their original entry date. Each micro-batch looks up only the
    activities it references, and is compared against only the dates it affects.
    """
    source = open_source(spark, source)
    keys = ["district_id", "entry_date"]
    metrics_table = KeyedTable(spark, folder or new_scratch_path(spark, "daily"), keys)
    district_lookup = KeyedTable(
        spark, new_scratch_path(spark, "districts"), ["activity_id"]
    )
    district_lookup.replace(get_activity_dimensions(source, "district_id"))
    attendance_df = read_attendance(
        read_relation_stream(source, "project_members", pace)
    ).dropna(subset="listed_at")

    def upsert_daily_metrics(batch_df: DataFrame, **metadata) -> None:
        seen_log = KeyedLog(
            spark,
            f"{metrics_table.path}/seen",
            keys,
            as_of=metrics_table.notes.get("seen", 0),
        )
        enriched_df = spread_join(
            batch_df, district_lookup.read_for(batch_df), "activity_id"
        )
        # Expand each row into two grouping sets for its date: one by activity and one by member.
        expanded_df = expand_grouping_sets(
            enriched_df, "entry", {"activity": ["activity_id"], "person": ["member_id"]}
        )
        with short_lived_copy(
            expanded_df.groupBy(expanded_df.columns).count()
        ) as entry_counts_df:
            new_entries_df = entry_counts_df.drop("count")
            if seen_log.version:
                new_entries_df = join_null_safe(
                    new_entries_df,
                    seen_log.read_for(entry_counts_df),
                    new_entries_df.columns,
                    "anti",
                )
            row_counts_df = entry_counts_df.filter(F.col("entry") == "activity").select(
                *keys, "count"
            )
            daily_groups = (
                seen_log.upsert(new_entries_df)
                .unionByName(row_counts_df, allowMissingColumns=True)
                .groupBy(*keys)
            )
            increments_df = daily_groups.agg(
                F.sum("count"), F.count("activity_id"), F.count("member_id")
            ).toDF(*keys, *_DAILY_METRICS)
            totals_df = add_stored_counts(
                increments_df,
                metrics_table.read_for(entry_counts_df),
                keys,
                _DAILY_METRICS,
            )
            metrics_table.upsert(
                totals_df.select(increments_df.columns),
                seen=seen_log.version,
                **metadata,
            )

    dated_df = attendance_df.select(
        *PAIR_COLUMNS, F.col("listed_at").cast("date").alias("entry_date")
    )
    await_queries(
        start_upsert_stream(metrics_table, dated_df, upsert_daily_metrics, pace)
    )
    return metrics_table.read()


def stream_prompt_attendance(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Run a stream-stream join of attendance and activities, keeping the attendance that was entered promptly.

    Attendance rows are packed, so the join state holds one entry per pack rather than per row, and heavily
    duplicated input shrinks before the shuffle. The join key is the activity, a time bucket and a salt, so
    a long-running activity is spread over many tasks and compared only with rows in the same time bucket.
    """
    source = open_source(spark, source)
    folder = folder or new_scratch_path(spark, "prompt")
    window_start = F.col("activity_created_at") - PROMPT_BEFORE
    window_end = F.col("activity_created_at") + PROMPT_AFTER
    packed_columns = ["member_id", "listed_at"]
    salt_count = _resolve_salt_counts(source, f"{folder}/pairs_checkpoint")

    attendance_df = read_attendance(
        read_relation_stream(source, "project_members", pace)
    ).dropna()
    attendance_df = attendance_df.withColumn(
        "stretch", period_index(F.col("listed_at"), _TIME_BUCKET_DURATION)
    )
    packed_df = pack_rows(attendance_df, ["activity_id", "stretch"]).withColumn(
        "slice", F.pmod(F.hash(*packed_columns), salt_count)
    )
    activities_df = (
        read_relation_stream(source, "project_activity", pace)
        .select(
            F.col("id").alias("activity_id"),
            F.col("created_at").alias("activity_created_at"),
        )
        .dropna()
        .transform(thin_out)
        .dropDuplicates()
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    period_index(window_start, _TIME_BUCKET_DURATION),
                    period_index(window_end, _TIME_BUCKET_DURATION),
                )
            ),
        )
        .withColumn("slice", F.explode(F.sequence(F.lit(0), salt_count - 1)))
    )
    joined_df = packed_df.join(
        activities_df, ["activity_id", "stretch", "slice"]
    ).repartition("activity_id", *packed_columns)
    pairs_df = (
        unpack_rows(joined_df, packed_columns)
        .filter(F.col("listed_at").between(window_start, window_end))
        .select(*PAIR_COLUMNS, "activity_created_at", "listed_at")
        .dropDuplicates()
    )
    await_queries(start_append_stream(f"{folder}/pairs", pairs_df, pace))
    return spark.read.schema(pairs_df.schema).parquet(f"{folder}/pairs")


def _resolve_salt_counts(source: Source, checkpoint_path: str) -> Column:
    """Return each activity's salt bucket count, which is fixed on the first run and saved with the checkpoint.

    Each activity row is replicated to all its salt buckets, so the default count grows only logarithmically
    with the number of state partitions. Hot keys in the existing files get a count based on their share of rows.
    The default count covers activities that become hot later, so other activities are not salted in historical
    time buckets, meaning those before the bucket containing the existing data's 99th percentile timestamp.
    """
    spark = source.spark
    salt_config_path = f"{checkpoint_path}/slices.json"
    if not storage.exists(spark, f"{checkpoint_path}/metadata"):
        attendance_df = read_attendance(arrived(source, "project_members"))
        hot_keys = find_hot_keys(attendance_df, F.col("activity_id"), with_null=False)
        default_salt_count = 2 * get_state_partition_count(spark).bit_length()
        storage.write_record(
            spark,
            salt_config_path,
            {
                "usual": default_salt_count,
                "hot": hot_keys,
                "open_from": _find_first_open_time_bucket(attendance_df),
            },
        )
    salt_config = storage.read_record(spark, salt_config_path) or _FALLBACK_SALT_COUNTS
    hot_keys = {
        int(count): activity_ids for count, activity_ids in salt_config["hot"].items()
    }
    min_salt_count = F.when(
        F.col("stretch") < F.lit(salt_config.get("open_from")), 1
    ).otherwise(salt_config["usual"])
    return F.greatest(salt_bucket_count(F.col("activity_id"), hot_keys), min_salt_count)


def _find_first_open_time_bucket(attendance_df: DataFrame) -> int | None:
    """Estimate the time bucket of the 99th percentile ``listed_at``, or return ``None`` if the input is too small."""
    if inputs_fit_broadcast(attendance_df):
        return None
    time_bucket = period_index(F.col("listed_at"), _TIME_BUCKET_DURATION)
    return (
        attendance_df.sample(PROBE_FRACTION, seed=0)
        .agg(F.percentile_approx(time_bucket, 0.99))
        .first()[0]
    )
