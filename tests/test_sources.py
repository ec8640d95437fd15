"""Tests for Parquet, SQL file and database sources. Test credentials are fake."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldledger.errors import SchemaMismatchError, UnknownNameError
from fieldledger.jobs.exports import named_report_export
from fieldledger.plans.reports.by_name import VIEWS, run_named_report
from fieldledger.sources import FrameSource, open_source
from fieldledger.sources.named_sql import run_sql
from fieldledger.sources.schemas import SCHEMAS
from fieldledger.workspace import materialize
from tests.comparing import assert_same_rows
from tests.sessions import settings


def test_schema_error_lists_every_mismatch(spark):
    source = FrameSource(
        spark, {"group_register": spark.range(1).select(F.col("id").cast("string"))}
    )
    with pytest.raises(
        SchemaMismatchError, match="id is string, not bigint; group_name is missing"
    ):
        source.table("group_register")


def test_extra_columns_are_kept_only_on_request(spark):
    groups_df = spark.createDataFrame([], "note string, group_name string, id long")
    source = FrameSource(spark, {"group_register": groups_df})
    assert source.table("core.group_register").columns == ["id", "group_name"]
    assert source.as_stored("group_register").columns == ["note", "group_name", "id"]


def test_sql_resolves_qualified_and_unqualified_relations_and_preserves_literals(
    spark, tables
):
    source = open_source(
        spark, tables(group_register=[{"id": 2}, {"id": 1}, {"id": 3}])
    )
    views_before = spark.catalog.listTables()
    query = """
        -- Isn't about core.beneficiary; only about groups.
        WITH mine AS (SELECT id FROM CORE.`group_register`)
        SELECT core.group_register.id, 'core.group_register; {x}' AS note
        FROM group_register JOIN mine ON mine.id = group_register.id ORDER BY id DESC; -- done
    """
    assert run_sql(source, query).collect() == [
        (n, "core.group_register; {x}") for n in (3, 2, 1)
    ]
    assert spark.catalog.listTables() == views_before


def test_sql_header_comment_enables_postgresql_dialect(spark, tables):
    source = open_source(
        spark,
        tables(xform_extracted=[{"xform_id": 7, "value_label": '{"English": "Yes"}'}]),
    )
    query = """-- spelling: postgresql
        SELECT x.xform_id::text AS "The ""x"" form", x.value_label::json ->> 'English' "A/B label", '"a"::text' AS note
        FROM core."xform_extracted" x;
    """
    assert run_sql(source, query).first().asDict() == {
        'The "x" form': "7",
        "A/B label": "Yes",
        "note": '"a"::text',
    }


@pytest.mark.parametrize(
    "name, problem", [("absent", "unknown report"), ("stray", "unknown relation")]
)
def test_unknown_report_or_relation_raises_without_writing_output(
    spark, empty_tables, tmp_path, out, name, problem
):
    (tmp_path / "stray.sql").write_text(
        "SELECT * FROM beneficiary JOIN core.payments USING (id)"
    )
    with pytest.raises(UnknownNameError, match=problem):
        named_report_export(spark, empty_tables, out, name=name, reports=tmp_path)
    assert not Path(out).exists()


def test_report_can_query_predefined_views(spark, small_tables, tmp_path):
    source = open_source(spark, small_tables)
    for name, view in VIEWS.items():
        (tmp_path / "all.sql").write_text(f"SELECT * FROM {name};")
        assert (
            run_named_report(spark, source, "all", tmp_path).dtypes
            == view(source).dtypes
        )
    (tmp_path / "types.sql").write_text(
        "SELECT `Group type`, count(*) FROM beneficiary_report GROUP BY ALL"
    )
    expected_df = VIEWS["beneficiary_report"](source).groupBy("Group type").count()
    assert_same_rows(run_named_report(spark, source, "types", tmp_path), expected_df)


def test_roster_splits_skewed_group_across_partitions(spark, as_if_large):
    groups_df = spark.range(1000).withColumn("group_name", F.lit("any"))
    group_uid = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    members_df = spark.range(0, 60_000, 1, 16).select(
        group_uid.alias("group_uid"), F.col("id").alias("member_id")
    )
    source = FrameSource(
        spark,
        {
            "group_register": groups_df,
            "groups_members": members_df.to(SCHEMAS["groups_members"]),
        },
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, scaled_down_conf):
        roster_df = materialize(
            run_named_report(spark, source).withColumn("task", F.spark_partition_id())
        )
        assert (
            roster_df.groupBy("task")
            .count()
            .agg(F.max("count") / F.sum("count"))
            .first()[0]
            < 0.1
        )
