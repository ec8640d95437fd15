"""Household models trained on registration form answers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.joins import spread_join
from fieldledger.plans.models.learning import (
    answer_terms,
    get_consistent_households,
    is_held_out,
    predict_probability,
    normalize_code,
    with_features,
)
from fieldledger.plans.people import build_farm_baskets, sanitize_land_size
from fieldledger.programme import NO, YES
from fieldledger.sources import SourceLike, open_source
from fieldledger.workspace import materialize, materialize_and_count

# Sentinel value entered when a household does not know its land size.
UNKNOWN_LAND_SIZE = 99_999


def main_earning_classifier(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict the ``probability`` that farming is the main income for unlabelled and held-out households."""
    label_column = "agriculture_main_earning_source_id"
    # Land size is only meaningful with its unit, so cross the two into a single feature.
    size_bucket = F.concat_ws(
        "=",
        F.lit("land"),
        normalize_code("land_unit_id"),
        F.floor(F.log2(_land_size())),
    )
    households = get_consistent_households(open_source(spark, source)).select(
        "id",
        F.when(F.col(label_column).isin(YES, NO), F.col(label_column) == YES).alias(
            "actual"
        ),
        F.array_append(answer_terms(leave_out=label_column), size_bucket).alias(
            "terms"
        ),
    )
    is_training = F.col("actual").isNotNull() & ~is_held_out(F.col("id"))
    return predict_probability(materialize(households), "actual", is_training).select(
        "id", "actual", "probability"
    )


def cultivated_land_imputation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute an ``estimate`` of cultivated land where it is missing or invalid, and for held-out households.

    A regression predicts the cultivated share of a household's land, which is independent of the
    unit. If the cultivable size is also unknown, the estimate falls back to the median for the unit.
    """
    households = materialize(
        get_consistent_households(open_source(spark, source)).select(
            "id",
            sanitize_land_size(F.col("land_size_cultivated")).alias("actual"),
            _land_size().alias("held"),
            normalize_code("land_unit_id").alias("unit"),
            answer_terms().alias("terms"),
        )
    )
    is_training = F.col("actual").isNotNull() & ~is_held_out(F.col("id"))
    training_df = households.filter(is_training)

    median = F.percentile_approx("actual", 0.5).alias("unit_median")
    overall_median, landholder_count = training_df.agg(
        median, F.count_if(F.col("held") > 0)
    ).first()
    unit_medians = materialize(training_df.groupBy("unit").agg(median))
    scoring_df = spread_join(
        households.filter(~is_training), unit_medians, "unit", "left"
    )
    if landholder_count:
        examples = training_df.filter(F.col("held") > 0).withColumn(
            "label", _clip_to_unit_interval(F.col("actual") / F.col("held"))
        )
        scoring_df = (
            LinearRegression(regParam=0.001)
            .fit(with_features(examples))
            .transform(with_features(scoring_df))
        )
    else:
        scoring_df = scoring_df.withColumn("prediction", F.lit(1.0))

    estimate = F.coalesce(
        F.col("held") * _clip_to_unit_interval(F.col("prediction")),
        "unit_median",
        F.lit(overall_median or 0.0),
    )
    return scoring_df.select("id", "actual", estimate.alias("estimate"))


def farmer_segments(
    spark: SparkSession, source: SourceLike, segments: int = 8
) -> DataFrame:
    """Cluster farming households into segments by their farm items, using k-means.

    Households with identical items are clustered as one weighted point. ``distance`` is the
    squared distance from a household to its segment's centroid.
    """
    households = materialize(build_farm_baskets(open_source(spark, source)))
    baskets, basket_count = materialize_and_count(
        households.groupBy("items").agg(F.count("*").alias("households"))
    )
    if basket_count > 1:
        vectorizer = CountVectorizer(
            inputCol="items", outputCol="features", binary=True, vocabSize=2**31 - 1
        )
        features_df = vectorizer.fit(baskets).transform(baskets)
        # The block solver fails when there are fewer points than clusters.
        kmeans = KMeans(
            k=segments,
            seed=1,
            weightCol="households",
            predictionCol="segment",
            tol=0.01,
            solver="row",
        )
        baskets = materialize(
            kmeans.fit(features_df)
            .transform(features_df)
            .select(*baskets.columns, "segment")
        )
    else:
        baskets = baskets.withColumn("segment", F.lit(0))
    assignments = spread_join(households, _distances_from_mean(baskets), "items")
    return assignments.select(
        "id", F.size("items").alias("item_count"), "segment", "distance"
    )


def _distances_from_mean(baskets: DataFrame) -> DataFrame:
    """Compute the squared distance from each basket to its segment's centroid.

    The distance is the centroid's squared norm plus ``1 - 2 * share`` for each item in the basket,
    where ``share`` is the fraction of the segment's households that have the item.
    """
    basket_items = baskets.withColumn("item", F.explode("items"))
    segment_sizes = baskets.groupBy("segment").agg(
        F.sum("households").alias("segment_size")
    )
    item_counts = basket_items.groupBy("segment", "item").agg(
        F.sum("households").alias("keepers")
    )
    share = F.col("keepers") / F.col("segment_size")
    centroids = materialize(
        item_counts.join(segment_sizes, "segment").select(
            "segment", "item", share.alias("share")
        )
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("share") ** 2).alias("squared_length")
    )
    distance_offsets = (
        spread_join(basket_items, centroids, ["segment", "item"])
        .groupBy("items", "segment")
        .agg(F.sum(1 - 2 * F.col("share")).alias("step"))
    )
    distance = F.greatest(F.col("squared_length") + F.col("step"), F.lit(0.0))
    return spread_join(distance_offsets, squared_norms, "segment").select(
        "items", "segment", distance.alias("distance")
    )


def _land_size() -> Column:
    size = sanitize_land_size(F.col("land_size_cultivable"))
    return F.when(size != UNKNOWN_LAND_SIZE, size)


def _clip_to_unit_interval(value: Column) -> Column:
    """Clip ``value`` to [0, 1] so that outliers cannot skew the regression."""
    return F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0))
