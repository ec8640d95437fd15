"""Reports that decode questionnaire answers into labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.labels import translations
from fieldledger.operators.joins import join_null_safe, spread_join
from fieldledger.operators.repeats import count_distinct_ids, mark_duplicate_ids
from fieldledger.plans.codes import unpivot_answers, read_code_entries, code_labels
from fieldledger.programme import DEFAULT_LANGUAGE
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import materialize


def decoded_answers_long(
    spark: SparkSession, source: SourceLike, language: str = "Bangla"
) -> DataFrame:
    """Return one row per answer and code-list entry, labelled in ``language`` with English as the fallback.

    In long format, a duplicate code fans out only the matching answer, not the beneficiary's other ten.
    """
    source = open_source(spark, source)
    labels = translations(F.col("value_label"))

    def get_label(lang: str) -> Column:
        return F.when(
            labels[lang] != "",
            F.struct(
                labels[lang].alias("label_text"), F.lit(lang).alias("language_name")
            ),
        )

    label = F.coalesce(get_label(language), get_label(DEFAULT_LANGUAGE))
    entries = read_code_entries(source).select(
        "column_name", "code", label.alias("label")
    )
    answers = unpivot_answers(source.table("beneficiary"), "id").dropna(subset="code")
    return spread_join(answers, entries, ["column_name", "code"], "left").select(
        "id", "column_name", "code", "label.*"
    )


def answer_distribution_by_sex(
    spark: SparkSession, source: SourceLike, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Tabulate every coded question by sex, counting distinct beneficiaries rather than rows."""
    source = open_source(spark, source)
    group_keys = ["column_name", "gender_label"]
    answers = unpivot_answers(
        mark_duplicate_ids(source.table("beneficiary"), "id"),
        "repeated_id",
        "gender_label",
    )
    counts = materialize(
        answers.groupBy(*group_keys, "code").agg(
            count_distinct_ids().alias("beneficiaries")
        )
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("beneficiaries").alias("total"))
    labels = (
        code_labels(source, language)
        .groupBy("column_name", "code")
        .agg(F.min("value").alias("label_text"))
    )
    return (
        join_null_safe(counts, totals, group_keys)
        .join(labels, ["column_name", "code"], "left")
        .withColumn("share", F.col("beneficiaries") / F.col("total"))
        .select(
            "column_name",
            "code",
            "gender_label",
            "label_text",
            "beneficiaries",
            "share",
        )
    )
