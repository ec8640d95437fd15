"""Coded answers from the registration form and the code list that maps them to labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.labels import json_label
from fieldledger.programme import CODED_QUESTIONS, DEFAULT_LANGUAGE, HOUSEHOLD_FORM
from fieldledger.sources import Source


def coded_column() -> Column:
    """Map a code-list row to its beneficiary column name, or null for other forms and questions."""
    column_by_path = F.create_map(
        *(
            F.lit(text)
            for column, path in CODED_QUESTIONS.items()
            for text in (path, column)
        )
    )
    return F.when(
        F.col("xform_id") == HOUSEHOLD_FORM, column_by_path[F.col("field_name")]
    ).alias("column_name")


def read_code_entries(source: Source) -> DataFrame:
    """Read the code list for coded columns as ``column_name``, ``code`` and ``value_label``, keeping duplicates."""
    is_coded_question = (F.col("xform_id") == HOUSEHOLD_FORM) & F.col(
        "field_name"
    ).isin(*CODED_QUESTIONS.values())
    entries = source.table("xform_extracted").filter(is_coded_question)
    return entries.select(
        coded_column(), F.col("value_text").alias("code"), "value_label"
    )


def code_labels(source: Source, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Return code-list entries as ``column_name``, ``code`` and ``value`` (the label in ``language``)."""
    label = json_label(F.col("value_label"), language)
    return read_code_entries(source).select("column_name", "code", label.alias("value"))


def unpivot_answers(beneficiaries: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the coded columns into ``column_name`` and ``code`` rows, retaining ``id_columns``."""
    return beneficiaries.unpivot(
        list(id_columns), list(CODED_QUESTIONS), "column_name", "code"
    )


def count_code_usage(source: Source) -> DataFrame:
    """Count beneficiary rows per ``column_name`` and non-null ``code``, as ``row_count``."""
    answers = unpivot_answers(source.table("beneficiary")).dropna()
    return answers.groupBy("column_name", "code").agg(F.count("*").alias("row_count"))
