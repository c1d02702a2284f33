"""Queries for recommender input, training, serving and evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wordtrail.jobs import training
from wordtrail.models import evaluation, interactions
from wordtrail.models.recommender import TrainingSet
from wordtrail.operators import lists
from wordtrail.plans.defaults import TRAINING_CUTOFF
from wordtrail.plans.inputs import stored_log
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.keyed import list_table
from wordtrail.sources.logs import FileLog


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged checks per user and word, assigning dense numeric ids to both."""
    interactions_df = interactions.count_logged_interactions(
        read_table(spark, data_dir, "check_log")
    )
    return interactions.interaction_matrix(interactions_df)


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the check log, save the model, then publish and return ten words per user."""
    work_dir = scratch_path(spark, "training")
    published_df = training.train_and_publish(
        stored_log(spark, data_dir, "check_log"),
        FileLog(spark, f"{work_dir}/rec_log"),
        f"{work_dir}/model",
    )
    return lists.explode_list_entries(published_df)


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model, upsert the trained users' lists, and serve all requesting users."""
    work_dir = scratch_path(spark, "recommendation-flow")
    table = list_table(spark, f"{work_dir}/recommendations")
    table.seed(_read_latest_lists(spark, data_dir))
    return training.retrain_and_serve(
        check_log=stored_log(spark, data_dir, "check_log"),
        list_log=FileLog(spark, f"{work_dir}/rec_log"),
        list_table=table,
        model_path=f"{work_dir}/model",
        progress=f"{work_dir}/progress",
        requests=read_table(spark, data_dir, "panel_requests"),
        checks=read_table(spark, data_dir, "word_checks"),
    )


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's stored list for display, falling back to popular words."""
    users_df = lists.get_requesting_users(read_table(spark, data_dir, "panel_requests"))
    checks_df = read_table(spark, data_dir, "word_checks")
    return lists.with_display_columns(
        lists.serve_lists(users_df, _read_latest_lists(spark, data_dir), checks_df)
    )


def popular_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-checked words of all time, used as the cold-start list."""
    return lists.popular_words(read_table(spark, data_dir, "word_checks"))


def recommender_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the check log, save the model, and return the reloaded user and word factors."""
    interactions_df = interactions.count_logged_interactions(
        read_table(spark, data_dir, "check_log")
    )
    return TrainingSet(interactions_df).fit().save(scratch_path(spark, "model")).vectors


def recommend_unseen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten words per user, excluding words they have already clicked."""
    training_set = _build_training_set(read_table(spark, data_dir, "word_checks"))
    return training_set.fit().materialized().recommend(seen=training_set.pairs)


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's vector and its ten nearest neighbours in the latent factor space."""
    training_set = _build_training_set(read_table(spark, data_dir, "word_checks"))
    return training_set.fit().materialized().similar_words()


def fold_in_new_learners(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend words to users first seen after the cutoff, using a model trained up to it."""
    train_df, holdout_df = evaluation.split_by_cutoff(
        read_table(spark, data_dir, "word_checks"), cutoff
    )
    model = _build_training_set(train_df).fit().save(scratch_path(spark, "model"))
    return model.recommend(
        users=model.fold_in(evaluation.count_new_user_interactions(holdout_df, model))
    )


def recommender_holdout(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compare the model's holdout hits per user with the popularity baseline."""
    return evaluation.evaluate_holdout(
        read_table(spark, data_dir, "word_checks"), cutoff
    )


def recommender_tuning(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Report holdout hits for six hyperparameter settings and save the best model."""
    best_model, report_df = evaluation.tune(
        read_table(spark, data_dir, "word_checks"), cutoff
    )
    best_model.save(scratch_path(spark, "tuned-model"))
    return report_df


def fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests that fell back to popular words because the user had no list yet."""
    requests_df = read_table(spark, data_dir, "panel_requests")
    return lists.fallback_rate(requests_df, read_table(spark, data_dir, "rec_log"))


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how often a clicked word was on the user's list at click time."""
    checks_df = read_table(spark, data_dir, "word_checks")
    return lists.recommendation_hits(checks_df, read_table(spark, data_dir, "rec_log"))


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each published list changed from the user's previous one."""
    return lists.recommendation_churn(read_table(spark, data_dir, "rec_log"))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users each word is currently recommended to, and whether they clicked it."""
    checks_df = read_table(spark, data_dir, "word_checks")
    return lists.recommendation_exposure(_read_latest_lists(spark, data_dir), checks_df)


def _read_latest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.get_latest_lists(read_table(spark, data_dir, "rec_log"))


def _build_training_set(checks: DataFrame) -> TrainingSet:
    return TrainingSet(interactions.count_interactions(checks))
