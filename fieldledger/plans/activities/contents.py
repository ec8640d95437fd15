"""Reports on the contents of activity forms and attendance lists."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.forms import input_items
from fieldledger.plans.links import attendance
from fieldledger.programme import CLOSING_DATE
from fieldledger.sinks.datasets import format_dated_name, write_dataset
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import new_scratch_path, materialize


def activity_inputs_from_xml(
    spark: SparkSession,
    source: SourceLike,
    folder: str | None = None,
    day: date = CLOSING_DATE,
) -> DataFrame:
    """Sum the farm inputs distributed per district, as recorded in the activities' XML forms.

    Each distinct form is parsed once. Malformed forms are quarantined in the ``Broken_forms`` dataset in ``folder``.
    """
    activities = open_source(spark, source).table("project_activity")
    forms = (
        activities.select("id", "district_id", "xml").dropna(subset="xml").distinct()
    )
    parsed = forms.withColumn("items", input_items(F.col("xml")))
    parsed = materialize(
        parsed.withColumn("xml", F.when(F.col("items").isNull(), F.col("xml")))
    )

    malformed = parsed.dropna(subset="xml").select(
        F.col("id").alias("activity_id"), "district_id", "xml"
    )
    write_dataset(
        malformed,
        folder or new_scratch_path(spark, "quarantine"),
        format_dated_name("Broken_forms", day),
    )

    quantity = F.when(
        F.col("qty").rlike(r"\A[0-9]{1,9}\z"), F.col("qty").try_cast("bigint")
    )
    return (
        parsed.select("id", "district_id", F.inline("items"))
        .dropna(subset="name")
        .groupBy("district_id", F.col("name").alias("item_name"))
        .agg(
            F.sum(F.zeroifnull(quantity)).alias("quantity"),
            F.count_if(quantity.isNull()).alias("bad_quantities"),
            F.count_distinct("id").alias("activities"),
        )
    )


def approx_heavy_activities(
    spark: SparkSession, source: SourceLike, min_share: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Find heavy hitters: activity ids that account for at least ``min_share`` of all attendance rows.

    The estimate is an exact count: each task shuffles one partial count per activity, which is
    cheaper than the second scan needed to verify a sketch's candidates.
    """
    attendance_df = attendance(open_source(spark, source))
    counts = materialize(
        attendance_df.groupBy("activity_id").agg(F.count("*").alias("rows_estimate"))
    ).dropna()
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("rows_estimate")).scalar()
    )
    return with_total.filter(
        F.col("rows_estimate") * min_share.denominator
        >= F.col("total_rows") * min_share.numerator
    )
