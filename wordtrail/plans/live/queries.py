"""Streaming queries that process all available input and return the resulting live table."""

from pyspark.sql import DataFrame, SparkSession

from wordtrail.functions.times import Period
from wordtrail.plans.defaults import REPORT_PERIOD
from wordtrail.plans.inputs import (
    open_archived_feed,
    replay_to_landing_feed,
    stored_log,
    read_table_stream,
)
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import read_table
from wordtrail.streaming import Run
from wordtrail.streaming.alerts import RelookupAlerts
from wordtrail.streaming.counts import InteractionCounts, LearnerStats
from wordtrail.streaming.engagement import SentenceEngagement
from wordtrail.streaming.sessions import LiveSessions
from wordtrail.streaming.tallies import CheckSeries, HotWords, PopularWords


def feed_to_learner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and return each user's top words and conjugations."""
    stats = LearnerStats(spark, scratch_path(spark, "click-flow"))
    stats.start(
        replay_to_landing_feed(spark, data_dir), _new_run(spark)
    ).awaitTermination()
    return stats.read()


def stream_checks_over_time(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Stream the check log and count distinct clicks and users per time bucket."""
    series = CheckSeries(
        spark, scratch_path(spark, "check-series"), period.chart_width(), period
    )
    series.start(
        stored_log(spark, data_dir, "check_log"), _new_run(spark)
    ).awaitTermination()
    return series.read()


def stream_popular_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the check log and return the top 10 words by distinct clicks."""
    popular_words = PopularWords(spark, scratch_path(spark, "popular-words"))
    popular_words.start(
        stored_log(spark, data_dir, "check_log"), _new_run(spark)
    ).awaitTermination()
    return popular_words.read()


def stream_hot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored checks and return the top 5 words per 7-day sliding window."""
    checks = read_table_stream(spark, data_dir, "word_checks")
    hot_words = HotWords(spark, scratch_path(spark, "hot-words"))
    hot_words.start(checks, _new_run(spark)).awaitTermination()
    return hot_words.read()


def stream_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed user-word counts from stored checks, then apply the check log's inserts and updates."""
    counts = InteractionCounts(spark, scratch_path(spark, "interaction-counts"))
    counts.seed(read_table(spark, data_dir, "word_checks"))
    counts.start(
        stored_log(spark, data_dir, "check_log"), _new_run(spark)
    ).awaitTermination()
    return counts.read()


def stream_study_sessions(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Stream the check log and return each user's study sessions."""
    sessions = LiveSessions(spark, scratch_path(spark, "study-sessions"), period)
    sessions.start(
        stored_log(spark, data_dir, "check_log"), _new_run(spark)
    ).awaitTermination()
    return sessions.read()


def stream_relookup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the check log and emit one alert per user and word on the third click."""
    alerts = RelookupAlerts(spark, scratch_path(spark, "relookup-alerts"))
    alerts.start(
        stored_log(spark, data_dir, "check_log"), _new_run(spark)
    ).awaitTermination()
    return alerts.read()


def stream_sentence_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and report each accepted sentence's clicks within 30 minutes of its event."""
    engagement = SentenceEngagement(spark, scratch_path(spark, "sentence-engagement"))
    engagement.start(
        open_archived_feed(spark, data_dir), _new_run(spark)
    ).awaitTermination()
    return engagement.read()


def _new_run(spark: SparkSession) -> Run:
    return Run(scratch_path(spark, "progress"))
