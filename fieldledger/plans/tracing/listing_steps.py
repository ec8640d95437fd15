"""Intermediate steps of the beneficiary listing, from source records to decoded labels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.integers import exact_integer
from fieldledger.functions.labels import is_json, json_label
from fieldledger.operators.joins import spread_join
from fieldledger.operators.lookups import decode_columns
from fieldledger.plans.codes import read_code_entries, code_labels
from fieldledger.plans.people import full_name
from fieldledger.plans.reports.listing import HEADINGS, HIDDEN_QUESTIONS
from fieldledger.programme import CODED_QUESTIONS, DEFAULT_LANGUAGE
from fieldledger.sources import SourceLike, open_source


def source_records(
    spark: SparkSession, source: SourceLike, relation: str = "beneficiary"
) -> DataFrame:
    """Return a source relation as the reports read it, after schema validation."""
    return open_source(spark, source).table(relation)


def passthrough_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Select the columns that the listing passes through unchanged, aliased to their headings, one row per record."""
    records = source_records(spark, source)
    passthrough_names = [
        column
        for column in HEADINGS
        if column in records.columns and column not in CODED_QUESTIONS
    ]
    return records.select(
        *(F.col(column).alias(HEADINGS[column]) for column in passthrough_names)
    )


def formatted_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each record's name parts and formatted full name; a missing part still leaves its separator space."""
    name_columns = ("b_first_name", "b_last_name", "b_middle_name")
    return source_records(spark, source).select(
        "id", *name_columns, full_name().alias("full_name")
    )


def expected_uids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each beneficiary id with the exact ``member_uid`` string that matches it in the membership join."""
    return (
        source_records(spark, source)
        .select("id")
        .distinct()
        .withColumn("member_uid", F.col("id").cast("string"))
    )


def matched_rows_per_group(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the membership rows that match each group row's id as an exact string; unmatched groups are omitted."""
    source = open_source(spark, source)
    memberships_by_group = source.table("groups_members").groupBy(
        exact_integer(F.col("group_uid")).alias("id")
    )
    return spread_join(
        source.table("group_register"),
        memberships_by_group.agg(F.count("*").alias("membership_rows")),
        "id",
    )


def form_code_list(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the code-list entries that the listing uses: one form and eleven questions."""
    return read_code_entries(open_source(spark, source))


def label_validity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every code-list row with a ``well_formed`` flag for whether its label is valid JSON."""
    return source_records(spark, source, "xform_extracted").withColumn(
        "well_formed", is_json(F.col("value_label"))
    )


def extracted_labels(
    spark: SparkSession, source: SourceLike, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return every code-list row with the ``label`` that the listing would extract from it."""
    codes = source_records(spark, source, "xform_extracted")
    return codes.withColumn("label", json_label(F.col("value_label"), language))


def labelled_answers(
    spark: SparkSession, source: SourceLike, columns: Iterable[str] = CODED_QUESTIONS
) -> DataFrame:
    """Return the codes in ``columns`` with their labels, including the fan-out from duplicate code-list entries."""
    source = open_source(spark, source)
    label_columns = {column: f"{column}_label" for column in columns}
    decoded = decode_columns(
        source.table("beneficiary"), code_labels(source), label_columns
    )
    return decoded.select(
        "id", *(name for pair in label_columns.items() for name in pair)
    )


def labelled_answer(
    spark: SparkSession, source: SourceLike, column: str = "education_id"
) -> DataFrame:
    """Return the codes and labels for a single question."""
    return labelled_answers(spark, source, [column])


def hidden_question_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each record's hidden-question codes, including the fan-out from their lookups."""
    return labelled_answers(spark, source, HIDDEN_QUESTIONS).select(
        "id", *HIDDEN_QUESTIONS
    )
