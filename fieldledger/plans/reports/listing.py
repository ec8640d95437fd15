"""The beneficiary listing: every registration with its groups and decoded answers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.integers import exact_integer
from fieldledger.operators.joins import spread_join, spread_many_to_many
from fieldledger.operators.lookups import decode_columns
from fieldledger.plans.codes import code_labels
from fieldledger.plans.links import memberships
from fieldledger.plans.people import full_name
from fieldledger.programme import CODED_QUESTIONS, DEFAULT_LANGUAGE
from fieldledger.sources import SourceLike, open_source

# The listing's columns in output order, mapped to the headings that its recipients expect.
HEADINGS = {
    "id": "id",
    "village_beneficiary": "Village",
    "group_type_id": "Group type",
    "full_name": "Name",
    "fathersname": "Father/Husband Name",
    "nid": "Nid",
    "gender_label": "Sex",
    "education_id": "Education label",
    "marital_status_id": "Marital status",
    "ethnicity": "Ethnicity",
    "group_name": "Group name",
    "land_size_cultivable": "Cultivable land",
    "land_size_cultivated": "Cultivated Land",
    "crops_cultivated_last_year": "Crops status land cultivated in the last year",
    "animal_kept_last_year": "Animals kept in the household during last year",
    "fisheries_kept_last_year": "Fisheries kept in the household during last year",
    "forestry_kept_last_year_id": (
        "Forestry water Farmer kept in the infrastructure in the household group during last year"
    ),
    "house_hold_access_to_water_infrastructure_id": "Water Farmer kept in the infrastructure",
    "is_beneficiary_lead_farmer_id": "Lead Farmer",
    "any_training_on_agriculture_id": "Training on Agriculture",
    "agriculture_main_earning_source_id": "Agriculture as main earning source",
    "card_no": "Bid",
    "b_mobile_number": "mobile",
}

# Coded columns that are decoded like the others but omitted from the output.
HIDDEN_QUESTIONS = tuple(column for column in CODED_QUESTIONS if column not in HEADINGS)

_FLAT_LABEL_COLUMNS = {
    "group_type_id": "group_type",
    "education_id": "education",
    "marital_status_id": "marital_status",
    "ethnicity": "ethnicity",
}


def beneficiary_report(
    spark: SparkSession, source: SourceLike, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return each beneficiary row once per group membership, with answer codes decoded to labels.

    Beneficiaries without a group are retained. A duplicate code-list entry duplicates the row, even if
    its question is hidden; ``listing_fanout_audit`` explains this fan-out.
    """
    source = open_source(spark, source)
    label_columns = {column: f"{column}_label" for column in CODED_QUESTIONS}
    beneficiaries = beneficiaries_with_groups(spark, source).withColumn(
        "full_name", full_name()
    )
    decoded = decode_columns(
        beneficiaries, code_labels(source, language), label_columns
    )
    return decoded.select(
        *(label_columns.get(column, column) for column in HEADINGS)
    ).toDF(*HEADINGS.values())


def member_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join memberships to group names, dropping rows whose ``group_uid`` matches no group id as an exact string."""
    source = open_source(spark, source)
    membership_rows = source.table("groups_members").withColumn(
        "id", exact_integer(F.col("group_uid"))
    )
    joined = spread_many_to_many(membership_rows, source.table("group_register"), "id")
    return joined.select(
        "member_uid", F.col("member_id").alias("card_no"), "group_name"
    )


def beneficiaries_with_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each beneficiary row once per membership, or once with a null group if it has none."""
    source = open_source(spark, source)
    join_key = exact_integer(F.col("member_uid")).alias("id")
    groups = member_groups(spark, source).select(join_key, "card_no", "group_name")
    membership_keys = source.table("groups_members").select(join_key)
    return spread_many_to_many(
        source.table("beneficiary"), groups, "id", "left", other_like=membership_keys
    )


def beneficiary_flat_listing(
    spark: SparkSession, source: SourceLike, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return exactly one row per beneficiary, so that the row count equals the beneficiary count.

    If an id has multiple names, groups or labels, the distinct values are concatenated with ``' | '``.
    """
    source = open_source(spark, source)

    def concat_sorted(values: Column) -> Column:
        return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), " | "))

    label_columns = {column: f"{column}_labels" for column in _FLAT_LABEL_COLUMNS}
    labels_by_code = (
        code_labels(source, language)
        .groupBy("column_name", "code")
        .agg(F.collect_set("value").alias("value"))
    )
    beneficiaries = (
        decode_columns(source.table("beneficiary"), labels_by_code, label_columns)
        .groupBy("id")
        .agg(
            concat_sorted(F.collect_set(full_name())).alias("full_name"),
            *(
                concat_sorted(_collect_distinct_elements(label_columns[column])).alias(
                    name
                )
                for column, name in _FLAT_LABEL_COLUMNS.items()
            ),
        )
    )

    groups_by_id = source.table("group_register").groupBy(F.col("id").alias("group_id"))
    membership_summary = (
        spread_join(
            memberships(source),
            groups_by_id.agg(F.collect_set("group_name").alias("names")),
            "group_id",
        )
        .groupBy(F.col("member_id").alias("id"))
        .agg(
            F.count("*").alias("group_count"),
            concat_sorted(_collect_distinct_elements("names")).alias("group_names"),
        )
    )
    listing = beneficiaries.join(membership_summary, "id", "left").fillna(
        {"group_count": 0}
    )
    return listing.select(
        "id", "full_name", "group_count", "group_names", *_FLAT_LABEL_COLUMNS.values()
    )


def _collect_distinct_elements(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column)))
