"""Recommender evaluation and hyperparameter tuning on a time-based holdout set."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.models.interactions import count_interactions
from wordtrail.models.recommender import Recommender, Settings, TrainingSet
from wordtrail.operators.lists import LIST_LENGTH, popular_words
from wordtrail.operators.ranking import collect_ranked_list
from wordtrail.session import materialize, run_concurrently

PARAM_GRID = tuple(
    Settings(rank, reg_param) for rank, reg_param in product((8, 16, 32), (0.1, 1.0))
)


def split_by_cutoff(checks: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split checks into those before the cutoff and those at or after it, dropping null ``ts``."""
    return checks.filter(F.col("ts") < cutoff), checks.filter(F.col("ts") >= cutoff)


def count_new_user_interactions(checks: DataFrame, model: Recommender) -> DataFrame:
    """Count interactions for cold-start users, who have no vector in the model."""
    return count_interactions(checks).join(model.users, "user_id", "left_anti")


def score_recommendations(
    model: Recommender, holdout_pairs: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` ``lemmas`` and the ``hits`` count per known user in the holdout set."""
    returning_users = model.users.join(
        holdout_pairs.select("user_id").distinct(), "user_id"
    )
    return (
        model.recommend(k, returning_users)
        .join(holdout_pairs, ["user_id", "lemma"], "left")
        .groupBy("user_id")
        .agg(
            collect_ranked_list("lemma")["lemma"].alias("lemmas"),
            F.count("checks").cast("int").alias("hits"),
        )
    )


def evaluate_holdout(
    checks: DataFrame,
    cutoff: datetime,
    params: Settings = Settings(),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Count each user's holdout hits for the model and for a popularity baseline."""
    train, holdout = split_by_cutoff(checks, cutoff)
    holdout_pairs = count_interactions(holdout)
    model = TrainingSet(count_interactions(train)).fit(params).materialized()
    popular = popular_words(train.filter(F.col("user_id").isNotNull()), k)
    # The popular list has at most k rows, so it is safe to broadcast.
    baseline = (
        holdout_pairs.join(F.broadcast(popular), "lemma", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("later_words"), F.count("rank").alias("popular_hits"))
    )
    return (
        score_recommendations(model, holdout_pairs, k)
        .join(baseline, "user_id")
        .select(
            "user_id",
            F.col("lemmas").alias("model_lemmas"),
            F.col("later_words").cast("int"),
            F.col("hits").alias("model_hits"),
            F.col("popular_hits").cast("int"),
        )
    )


def tune(
    checks: DataFrame,
    cutoff: datetime,
    grid: Sequence[Settings] = PARAM_GRID,
    parallelism: int = 3,
) -> tuple[Recommender, DataFrame]:
    """Run a grid search and return the best model and every candidate's scored recommendations.

    The best model has the most holdout hits. Ties go to fewer factors, then to less regularisation.
    """
    train, holdout = split_by_cutoff(checks, cutoff)
    training_set = TrainingSet(count_interactions(train))
    holdout_pairs = materialize(count_interactions(holdout))

    def fit_and_score(params: Settings) -> tuple[int, Recommender, DataFrame]:
        model = training_set.fit(params).materialized()
        scores = materialize(score_recommendations(model, holdout_pairs))
        return scores.agg(F.sum("hits")).first()[0] or 0, model, scores

    sorted_grid = sorted(
        grid, key=lambda params: (params.factors, params.regularisation)
    )
    fit_tasks = [partial(fit_and_score, params) for params in sorted_grid]
    results = run_concurrently(checks.sparkSession, fit_tasks, parallelism)
    _, best_model, _ = max(results, key=lambda result: result[0])
    reports = (
        scores.select(
            F.lit(model.settings.factors).alias("factors"),
            F.lit(str(model.settings.regularisation)).alias("regularisation"),
            "*",
            F.lit(model is best_model).alias("chosen"),
        )
        for _, model, scores in results
    )
    return best_model, reduce(DataFrame.union, reports)
