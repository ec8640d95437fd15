"""Record-level audits: duplicate ids, conflicting names and spreadsheet-unsafe text."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.text import concat_matching_names
from fieldledger.operators.joins import spread_join
from fieldledger.operators.repeats import find_duplicate_ids
from fieldledger.sinks.cells import CELL_LIMIT
from fieldledger.sources import SourceLike, open_source

# Maps each id column of an activity to its name column.
ID_TO_NAME_COLUMNS = {
    "project_id": "project_name",
    "agency_id": "agency_name",
    "broad_activity_id": "broad_activity_name",
    "sub_activity_id": "sub_activity_name",
    "sub_activity_name_id": "sub_activity_type_name",
    "location_id": "location_name",
    "division_id": "division_name",
    "district_id": "district_name",
    "upazila_id": "upazila_name",
}


def repeated_record_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find duplicate beneficiary, group and activity ids, and list the columns whose values differ."""
    source = open_source(spark, source)
    table_names = ("beneficiary", "group_register", "project_activity")
    return reduce(
        DataFrame.union,
        (
            _compare_rows(source.table(table_name), table_name)
            for table_name in table_names
        ),
    )


def _compare_rows(df: DataFrame, table_name: str) -> DataFrame:
    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    variants = (
        spread_join(df, find_duplicate_ids(df, "id"), "id", "semi")
        .groupBy(*df.columns)
        .count()
    )
    summary = variants.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        concat_matching_names(
            {name: has_conflict(name) for name in sorted(df.columns) if name != "id"}
        ).alias("differing_columns"),
    )
    return summary.select(F.lit(table_name).alias("relation_name"), "*")


def activity_name_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find project, agency, activity type and location ids with multiple names, which splits their totals."""
    id_name_structs = [
        F.struct(
            F.lit(id_column).alias("id_column"),
            F.col(id_column).alias("id_value"),
            F.col(name_column).alias("name"),
        )
        for id_column, name_column in ID_TO_NAME_COLUMNS.items()
    ]
    activities = open_source(spark, source).table("project_activity")
    name_counts = (
        activities.select(F.inline(F.array(*id_name_structs)))
        .dropna()
        .groupBy("id_column", "id_value", "name")
        .count()
    )
    return (
        name_counts.groupBy("id_column", "id_value")
        .agg(
            F.count("*").alias("name_count"),
            F.min_by("name", F.struct(-F.col("count"), "name")).alias("usual_name"),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
        .filter(F.col("name_count") > 1)
    )


def sheet_unsafe_cells(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find text that a spreadsheet would truncate, reject or evaluate as a formula."""
    source = open_source(spark, source)

    def unpivot_string_columns(table_name: str) -> DataFrame:
        df = source.table(table_name)
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.unpivot(
            [F.lit(table_name).alias("relation_name"), "id"],
            string_columns,
            "column_name",
            "text",
        )

    text = F.col("text")
    problems = concat_matching_names(
        {
            "too_long": F.length(text) > CELL_LIMIT,
            "control_character": text.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F]"),
            "formula": text.startswith("=") & (text != "="),
        }
    )
    return (
        unpivot_string_columns("beneficiary")
        .union(unpivot_string_columns("project_activity"))
        .filter(problems != "")
        .withColumn("problem", F.explode(F.split(problems, ",")))
        .groupBy("relation_name", "id", "column_name", "problem")
        .agg(F.count("*").alias("row_count"), F.max(F.length(text)).alias("max_length"))
    )
