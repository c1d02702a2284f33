"""Predict which words a user will look up again, to prioritize their reviews."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.functions.times import DAY, MICROSECOND
from wordtrail.operators.records import all_not_null
from wordtrail.session import materialize

HORIZON = timedelta(days=30)
FEATURES = (
    "past_checks",
    "month_checks",
    "idle_days",
    "span_days",
    "user_checks",
    "user_month_checks",
    "user_week_checks",
    "user_idle_days",
    "user_age_days",
    "word_checks_per_million",
    "word_checks_per_user",
)


def build_history_features(
    checks: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build features and a ``checked_again`` label per user-word pair checked before the cutoff.

    The pair, user and word features are computed only from checks before the cutoff.
    """
    ts = F.col("ts")
    age_micros = F.unix_micros(F.lit(cutoff)) - F.unix_micros(ts)
    age_days = F.when(ts < cutoff, age_micros / (DAY / MICROSECOND))
    pair_stats = materialize(
        checks.filter(all_not_null("user_id", "lemma") & (ts < cutoff + horizon))
        .groupBy("user_id", "lemma")
        .agg(
            F.count(age_days).alias("past_checks"),
            F.count_if(age_days <= 30).alias("month_checks"),
            F.count_if(age_days <= 7).alias("week_checks"),
            F.min(age_days).alias("idle_days"),
            F.max(age_days).alias("age_days"),
            F.bool_or(ts >= cutoff).alias("checked_again"),
        )
        .filter(F.col("past_checks") > 0)
    )
    user_stats = pair_stats.groupBy("user_id").agg(
        F.sum("past_checks").alias("user_checks"),
        F.sum("month_checks").alias("user_month_checks"),
        F.sum("week_checks").alias("user_week_checks"),
        F.min("idle_days").alias("user_idle_days"),
        F.max("age_days").alias("user_age_days"),
    )
    word_stats = pair_stats.groupBy("lemma").agg(
        F.sum("past_checks").alias("word_checks"),
        F.avg("past_checks").alias("word_checks_per_user"),
    )
    total_checks = pair_stats.agg(F.sum("past_checks")).scalar()
    features = F.array(*map(F.log1p, FEATURES))
    return (
        pair_stats.join(materialize(word_stats), "lemma")
        .join(user_stats, "user_id")
        .withColumn("span_days", F.col("age_days") - F.col("idle_days"))
        .withColumn(
            "word_checks_per_million", 1e6 * F.col("word_checks") / total_checks
        )
        .select(
            "user_id",
            "lemma",
            "past_checks",
            "checked_again",
            features.alias("features"),
        )
    )


def fit_relookup(
    checks: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on the last horizon before the cutoff, where labels are known."""
    examples = build_history_features(checks, cutoff - horizon, horizon).select(
        F.col("checked_again").cast("double").alias("label"), "features"
    )
    # One all-zero example per class keeps the fit well defined if the history has only one class.
    prior = checks.sparkSession.range(0, 2, 1, 1).select(
        "id", F.lit([0.0] * len(FEATURES))
    )
    # Iteratively reweighted least squares needs far fewer data passes than a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3
    )
    return regression.fit(_with_feature_vector(materialize(examples.union(prior))))


def predict_relookup(
    model: GeneralizedLinearRegressionModel,
    checks: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return each pair's ``probability`` of another check within the horizon and its true label."""
    scored = model.transform(
        _with_feature_vector(build_history_features(checks, cutoff, horizon))
    )
    return scored.drop("features").withColumnRenamed("prediction", "probability")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
