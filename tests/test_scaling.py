"""Tests that broadcast size and per-task data volume stay bounded as the tables grow."""

import random
import re
from datetime import datetime
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger import workspace
from fieldledger.jobs.comparison import export_day_diff
from fieldledger.jobs.exports import activity_report_export, activity_workbook_export
from fieldledger.operators import joins, rollup, sizes
from fieldledger.plans.groups.profiles import group_composition
from fieldledger.plans.reach.breakdowns import (
    reach_by_geography,
    reach_by_project_agency_type,
    reach_by_unique_person,
)
from fieldledger.sinks import datasets
from fieldledger.sources import open_source
from tests.comparing import assert_same_rows, largest_partition_fraction
from tests.sessions import settings


@pytest.fixture
def large_tables(spark, tables, monkeypatch):
    """Yield synthetic tables above the broadcast threshold. Projections of wide ones may be estimated below it."""
    ids = range(1, 401)
    noon = datetime(2024, 5, 6, 12)
    relations = {
        "beneficiary": [{"id": n} for n in ids],
        "group_register": [{"id": n, "group_name": f"Group {n}"} for n in ids],
        "groups_members": [{"group_uid": str(n), "member_uid": str(n)} for n in ids],
        "project_activity": [{"id": n} for n in ids],
        "project_activity_edits": [
            {"edit_id": n, "id": n, "updated_at": noon} for n in ids
        ],
        "project_members": [
            {"project_uid": str(n), "member_uid": str(n + 1)} for n in ids
        ],
    }
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    source = open_source(spark, tables(**relations))
    min_table_bytes = min(
        sizes.estimate_input_bytes(source.table(name)) for name in relations
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(min_table_bytes - 1)}
    ):
        yield source


def plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def broadcasts_ids(rows: DataFrame) -> bool:
    return bool(re.search(r"BroadcastExchange .*bigint", plan(rows)))


def test_spread_join_broadcasts_small_side_when_large_side_is_underestimated(
    spark, large_tables
):
    joined_df = joins.spread_join(
        large_tables.table("beneficiary"), spark.range(300), "id"
    ).select("id")
    assert re.search(r"BroadcastExchange .*\n.*Range", plan(joined_df))
    assert joined_df.count() == 299


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("flood", [0, 200])
def test_distinct_join_matches_group_by_then_join(spark, as_if_large, how, flood):
    values = [(key, n % 30) for key in (1, 8, None) for n in range(50)] + [
        (2, None),
        (2, None),
        (3, 1),
        (4, 1),
    ]
    left_df = spark.createDataFrame(
        values + [(1, 7)] * flood, "key int, number bigint"
    ).coalesce(2)
    right_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
        "key bigint, text string",
    )
    expected_df = left_df.groupBy("key", "number").count().join(right_df, "key", how)
    joined_df = joins.distinct_join(left_df, right_df, "key", how, copies="count")
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_distinct_join_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    df = spark.range(32_000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(hot_key)
    )
    assert (
        largest_partition_fraction(
            joins.distinct_join(df, spark.range(32_000).toDF("key"), "key", "left")
        )
        < 0.25
    )


def test_group_composition_does_not_broadcast_beneficiaries(spark, large_tables):
    assert not broadcasts_ids(group_composition(spark, large_tables))


def capture_staged_dataframes(job, *args) -> list[DataFrame]:
    with mock.patch.object(
        datasets, "_stage_chunks", wraps=datasets._stage_chunks
    ) as stage_spy:
        job(*args)
    return [call.args[0] for call in stage_spy.call_args_list]


def test_day_diff_does_not_broadcast_beneficiaries_or_stored_versions(
    spark, large_tables, out
):
    assert list(
        map(
            broadcasts_ids,
            capture_staged_dataframes(export_day_diff, spark, large_tables, out),
        )
    ) == [False, False]


def filter_by_input_relation(relation: str, dfs: list[DataFrame]) -> list[DataFrame]:
    return [
        df
        for df in dfs
        if any(f"/{relation}.parquet/" in file for file in df.inputFiles())
    ]


def test_day_diff_detects_hot_keys_once_for_attendance_and_never_for_edits(
    spark, large_tables, out
):
    with mock.patch.object(
        joins, "find_hot_keys", wraps=joins.find_hot_keys
    ) as hot_keys_spy:
        export_day_diff(spark, large_tables, out)
    probed_dfs = [call.args[0] for call in hot_keys_spy.call_args_list]
    assert len(filter_by_input_relation("project_members", probed_dfs)) == 1
    assert not filter_by_input_relation("project_activity_edits", probed_dfs)


def test_day_diff_scans_beneficiaries_once_and_counts_days_in_separate_partitions(
    spark, large_tables, uncoalesced, out
):
    with mock.patch.object(
        workspace, "_write_copy", wraps=workspace._write_copy
    ) as copy_spy:
        staged_dfs = capture_staged_dataframes(
            export_day_diff, spark, large_tables, out
        )
    (counts_df,) = filter_by_input_relation(
        "beneficiary", staged_dfs + [call.args[0] for call in copy_spy.call_args_list]
    )
    assert not broadcasts_ids(counts_df)
    assert len(counts_df.collect()) == 800
    final_plan = plan(counts_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet .*gender_label", final_plan)) == 1
    assert (
        counts_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("day").alias("days"))
        .filter("days > 1")
        .isEmpty()
    )


def test_export_rerun_does_not_broadcast_beneficiaries(spark, large_tables, out):
    for _ in range(2):
        assert (
            list(
                map(
                    broadcasts_ids,
                    capture_staged_dataframes(
                        activity_report_export, spark, large_tables, out
                    ),
                )
            )
            == [False] * 3
        )


def test_workbook_export_does_not_broadcast_beneficiaries(spark, large_tables, out):
    assert list(
        map(
            broadcasts_ids,
            capture_staged_dataframes(
                activity_workbook_export, spark, large_tables, out
            ),
        )
    ) == [False]


def test_distinct_subtotals_match_cube_of_distinct_counts(spark):
    rng, values = random.Random(1), [None, 1, 2]
    visits = [(rng.randrange(40), *rng.choices(values, k=3)) for _ in range(200)]
    df = spark.createDataFrame(visits, "person int, a int, b int, c int")
    levels = {
        "".join(keys): keys for size in range(4) for keys in combinations("abc", size)
    }
    is_odd = F.col("person") % 2 == 1
    people_df = df.groupBy("person").agg(
        F.collect_list(F.struct(*"abc")).alias("cells")
    )
    people_df = people_df.select(
        "cells", F.lit(1).alias("everyone"), is_odd.alias("odd")
    )

    level = F.concat_ws(
        "", *(F.when(F.grouping(name) == 0, name) for name in "abc")
    ).alias("level")
    counts = F.count_distinct("person").alias("everyone"), F.count_distinct(
        F.when(is_odd, df.person)
    ).alias("odd")
    expected_df = df.cube(*"abc").agg(level, *counts)
    assert_same_rows(
        rollup.distinct_subtotals(people_df, "cells", "level", levels).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_reach_subtotals_do_not_group_by_member_or_activity_id(spark, large_tables):
    groupings = re.findall(
        r"Aggregate\(keys=\[(.*?)\]",
        plan(reach_by_project_agency_type(spark, large_tables)),
    )
    subtotal_groupings = [keys for keys in groupings if "grouped_by" in keys]
    assert subtotal_groupings and not any(
        re.search(r"\b(member|activity)_id", keys) for keys in subtotal_groupings
    )


def test_export_partition_count_scales_with_attendance_size(
    spark, large_tables, out, monkeypatch
):
    monkeypatch.setattr(
        sizes,
        "PARTITION_INPUT",
        sizes.estimate_input_bytes(large_tables.table("project_members")) // 20,
    )
    plans = "".join(
        map(
            plan,
            capture_staged_dataframes(activity_report_export, spark, large_tables, out),
        )
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(member_id.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert int(num_partitions) >= 20


def fixed_shuffle_partition_counts(keys: list[str], *dfs: DataFrame) -> list[int]:
    """Return the partition counts of the shuffles on ``keys`` that AQE cannot coalesce."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    counts = re.findall(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM",
        "".join(map(plan, dfs)),
    )
    return list(map(int, counts))


@pytest.mark.parametrize("shares", [20, 60])
def test_export_partition_count_scales_with_beneficiary_table_size(
    spark, large_tables, out, monkeypatch, shares
):
    monkeypatch.setattr(
        sizes,
        "PARTITION_INPUT",
        sizes.estimate_input_bytes(large_tables.table("beneficiary")) // shares,
    )
    (num_partitions,) = fixed_shuffle_partition_counts(
        ["id"],
        *capture_staged_dataframes(activity_report_export, spark, large_tables, out),
    )
    assert num_partitions >= shares


@pytest.mark.parametrize("flood", [0, 400])
def test_skewed_member_rows_are_aggregated_before_shuffle(spark, as_if_large, flood):
    values = [(n, age) for n in (*range(99), None) for age in (10, n, None)] + [
        (7, 10)
    ] * flood
    df = spark.createDataFrame(values, "id bigint, age int")
    flags_df = rollup.aggregate_member_flags(
        df, F.col("id").alias("member"), {"adult": F.col("age") >= 18}
    )
    assert len(fixed_shuffle_partition_counts(["id"], flags_df)) == (0 if flood else 1)
    assert_same_rows(flags_df, [(None, False), *((n, n >= 18) for n in range(99))])


@pytest.mark.parametrize("report", [reach_by_geography, reach_by_unique_person])
def test_reach_does_not_broadcast_beneficiaries_or_activities(
    spark, large_tables, report
):
    assert not broadcasts_ids(report(spark, large_tables))
