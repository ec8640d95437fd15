"""Shared model utilities: household selection, feature engineering and the holdout split."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.integers import to_integer
from fieldledger.functions.text import folded
from fieldledger.plans.people import farm_items
from fieldledger.programme import CODED_QUESTIONS
from fieldledger.sources import Source
from fieldledger.workspace import new_scratch_path

HOLDOUT_MODULUS = 5
NUM_HASHED_FEATURES = 1024


def is_held_out(member_id: Column) -> Column:
    """Check whether an id is in the holdout set, which is excluded from training and used for evaluation."""
    return member_id % HOLDOUT_MODULUS == 0


def get_consistent_households(source: Source) -> DataFrame:
    """Return one row per beneficiary id, excluding ids with conflicting rows."""
    beneficiaries = source.table("beneficiary")
    row_struct = F.struct(*beneficiaries.columns)
    bounds = beneficiaries.groupBy("id").agg(
        F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest")
    )
    return bounds.filter(F.col("least") == F.col("greatest")).select("least.*")


def normalize_code(column: str) -> Column:
    """Trim and case-fold a coded answer and strip its leading zeros; return ``'?'`` if it is missing."""
    return F.coalesce(F.ltrim(folded(F.col(column)), F.lit("0")), F.lit("?"))


def answer_terms(leave_out: str | None = None) -> Column:
    """Encode a household's answers as terms such as ``education_id=3``, excluding personal ids, names and numbers."""
    features = {
        column: normalize_code(column)
        for column in (*CODED_QUESTIONS, "gender_label")
        if column != leave_out
    }
    features["age_decade"] = F.floor(to_integer(F.col("age")) / 10)
    return F.concat(
        F.array(
            *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
        ),
        farm_items(),
    )


def with_features(df: DataFrame, numeric_columns: Sequence[str] = ()) -> DataFrame:
    """Add a ``features`` vector assembled from the ``terms`` column and ``numeric_columns``.

    Feature hashing avoids fitting a vocabulary and tolerates unseen answers.
    """
    hashed_df = HashingTF(
        inputCol="terms",
        outputCol="hashed",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(df)
    return VectorAssembler(
        inputCols=["hashed", *numeric_columns], outputCol="features"
    ).transform(hashed_df)


def predict_probability(
    df: DataFrame,
    label_column: str,
    is_training: Column,
    numeric_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on rows matching ``is_training`` and predict a ``probability`` for the rest.

    If the training set lacks either class, every prediction is the smoothed positive rate.
    """
    training_df = df.filter(is_training)
    scoring_df = df.filter(~is_training)
    total_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (total_count + 2))
        )
    examples = with_features(training_df, numeric_columns).withColumn(
        "label", F.col(label_column).cast("double")
    )
    # A newly fitted model references the SparkSession, which cannot be serialized to tasks; a reloaded one does not.
    model_path = new_scratch_path(df.sparkSession, "model")
    LogisticRegression(regParam=0.005, maxIter=20).fit(examples).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    return model.transform(with_features(scoring_df, numeric_columns)).withColumn(
        "probability", vector_to_array("probability")[1]
    )
