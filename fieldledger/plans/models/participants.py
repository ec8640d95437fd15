"""Participant models trained on attendance history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.times import start_of_day
from fieldledger.operators.joins import spread_join
from fieldledger.operators.ordering import top_n_per_group
from fieldledger.operators.sizes import get_shuffle_partitions
from fieldledger.plans.links import get_activity_dimensions, attendance, reached
from fieldledger.plans.models.learning import (
    answer_terms,
    is_held_out,
    predict_probability,
)
from fieldledger.programme import YEAR_END
from fieldledger.sources import FrameSource, SourceLike, open_source
from fieldledger.workspace import materialize

# Lookback windows for the attendance count features, in days before the cutoff.
_LOOKBACK_DAYS = (90, 180, 365, 730)

# Number of MinHash neighbourhoods (buckets of similar histories) assigned to each participant.
_NUM_NEIGHBOURHOODS = 8


def participant_return_prediction(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = date(YEAR_END.year, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Predict the ``probability`` that each held-out participant attends again within ``months`` of ``cutoff``.

    The features are the household's answers and the participant's attendance recency and frequency
    before the cutoff. ``returned`` is the observed outcome.
    """
    source = open_source(spark, source)
    listed_date = F.col("listed_at").cast("date")
    days_before = F.when(listed_date < cutoff, F.datediff(F.lit(cutoff), listed_date))
    attendance_features = {
        "listings": F.count(days_before),
        "days_since_last": F.min(days_before),
        "days_since_first": F.max(days_before),
        **{
            f"listings_{days}": F.count_if(days_before <= days)
            for days in _LOOKBACK_DAYS
        },
    }
    returned = (
        F.count_if(
            (listed_date >= cutoff)
            & (listed_date < F.add_months(F.lit(cutoff), months))
        )
        > 0
    )
    participants = (
        attendance(source)
        .groupBy(F.col("member_id").alias("beneficiary_id"))
        .agg(
            returned.alias("returned"),
            *(
                F.log1p(feature).alias(name)
                for name, feature in attendance_features.items()
            ),
        )
        .filter(F.col("listings") > 0)
    )
    beneficiaries = source.table("beneficiary").groupBy(
        F.col("id").alias("beneficiary_id")
    )
    examples = materialize(
        participants.join(
            beneficiaries.agg(F.min(answer_terms()).alias("terms")), "beneficiary_id"
        )
    )
    predictions = predict_probability(
        examples,
        "returned",
        ~is_held_out(F.col("beneficiary_id")),
        list(attendance_features),
    )
    return predictions.select("beneficiary_id", "returned", "probability")


def sub_activity_recommendations(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = date(YEAR_END.year, 1, 1),
    count: int = 5,
) -> DataFrame:
    """Recommend the top ``count`` sub-activities that each participant had not attended before ``cutoff``.

    Similar histories hash to the same MinHash neighbourhoods, and a sub-activity is scored by the share
    of a participant's neighbours who attended it (Das, Datar, Garg and Rajaram, WWW 2007). This avoids
    pairwise comparison of participants or sub-activities, and identical histories are scored only once.
    """
    source = open_source(spark, source)
    prior_attendance = source.table("project_members").filter(
        F.col("created_at") < start_of_day(cutoff)
    )
    sub_activities = get_activity_dimensions(source, "sub_activity_id").dropna()
    interactions = reached(
        FrameSource(spark, {"project_members": prior_attendance}, source),
        sub_activities,
    )
    participants = materialize(
        interactions.groupBy("member_id").agg(
            F.sort_array(F.collect_set("sub_activity_id")).alias("tried")
        )
    )
    histories = participants.groupBy("tried").agg(
        F.min("member_id").alias("history"), F.count("*").alias("people")
    )
    histories = materialize(histories)

    top_candidates = top_n_per_group(
        _score_candidates(histories),
        ["history"],
        [F.desc("score"), F.asc("sub_activity_id")],
        count,
        "rank_no",
    )
    return spread_join(
        participants, top_candidates.join(histories, "history"), "tried"
    ).select(
        F.col("member_id").alias("beneficiary_id"),
        "rank_no",
        "sub_activity_id",
        "score",
    )


def _score_candidates(histories: DataFrame) -> DataFrame:
    """Compute a ``score`` for each ``sub_activity_id`` not already in a ``history``."""
    # The steps below fan out rows, so use a fixed partition count rather than one based on the current data size.
    histories = histories.repartition(
        get_shuffle_partitions(histories.sparkSession), "history"
    )
    assignments = histories.withColumn(
        "neighbourhood", F.explode(_neighbourhood_keys(F.col("tried")))
    )

    neighbourhood_sizes = assignments.groupBy("neighbourhood").agg(
        F.sum("people").alias("residents")
    )
    grouped_interactions = assignments.withColumn(
        "sub_activity_id", F.explode("tried")
    ).groupBy("neighbourhood", "sub_activity_id")
    attendee_counts = materialize(
        grouped_interactions.agg(F.sum("people").alias("takers")).join(
            neighbourhood_sizes, "neighbourhood"
        )
    )
    return (
        spread_join(assignments, attendee_counts, "neighbourhood")
        .filter(~F.array_contains("tried", F.col("sub_activity_id")))
        .groupBy("history", "sub_activity_id")
        .agg(F.sum(F.col("takers") / F.col("residents")).alias("score"))
    )


def _neighbourhood_keys(sub_activity_ids: Column) -> Column:
    """Return a history's MinHash neighbourhood keys, plus a global key so that every sub-activity gets a score."""

    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform(sub_activity_ids, lambda x: F.xxhash64(F.lit(seed), x))
        )

    return F.array(
        F.lit(0),
        *(
            F.xxhash64(min_hash(2 * n), min_hash(2 * n + 1))
            for n in range(_NUM_NEIGHBOURHOODS)
        ),
    )
