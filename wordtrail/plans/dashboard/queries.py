"""Queries for individual dashboard panels, the full refresh and approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from wordtrail.functions.times import MICROSECOND, Period
from wordtrail.jobs import publishing
from wordtrail.operators import dashboard, sketches
from wordtrail.plans.defaults import REPORT_PERIOD, VIEWER_TIME_ZONE
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import read_checks, read_table, table_path
from wordtrail.sources.snapshots import Snapshots


def dashboard_refresh(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Write all dashboard panels, both overall and per user, and return their rows."""
    target = Snapshots(spark, scratch_path(spark, "dashboard"))
    return publishing.refresh_dashboard(
        _read_checks(spark, data_dir, period), period, target
    )


def top_words(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    user_id: str | None = None,
) -> DataFrame:
    """Return the top 50 words by check count in the period."""
    return dashboard.top_words(_read_checks(spark, data_dir, period), period, user_id)


def top_conjugations(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    user_id: str | None = None,
) -> DataFrame:
    """Return the top 20 conjugation chains by check count in the period."""
    return dashboard.top_conjugations(
        _read_checks(spark, data_dir, period), period, user_id
    )


def pos_distribution(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the distribution of the period's checks across the 15 most-checked POS tags."""
    return dashboard.pos_distribution(_read_checks(spark, data_dir, period), period)


def checks_over_time(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    user_id: str | None = None,
) -> DataFrame:
    """Count checks per time bucket, with the bucket width derived from the period."""
    return dashboard.checks_over_time(
        _read_checks(spark, data_dir, period), period, user_id
    )


def daily_checks(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    zone: str = VIEWER_TIME_ZONE,
) -> DataFrame:
    """Count checks per calendar day in the viewer's time zone, along with the overall total."""
    return dashboard.daily_checks(_read_checks(spark, data_dir, period), period, zone)


def study_hours(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    zone: str = VIEWER_TIME_ZONE,
) -> DataFrame:
    """Count checks by weekday and hour in the viewer's time zone."""
    return dashboard.study_hours(_read_checks(spark, data_dir, period), period, zone)


def total_checks(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count all checks in the period."""
    return dashboard.total_checks(_read_checks(spark, data_dir, period), period)


def learner_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users for the dashboard's user filter."""
    return dashboard.distinct_learners(read_table(spark, data_dir, "word_checks"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter words (at least 0.2% of all checks) using a mergeable sketch."""
    return sketches.heavy_hitter_words(read_table(spark, data_dir, "word_checks"))


def approx_active_learners(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day of the period, end exclusive."""
    end_exclusive_period = Period(period.start, period.end - MICROSECOND)
    return sketches.active_learners(
        read_table(spark, data_dir, "word_checks"), end_exclusive_period
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between a click and its arrival in the check log."""
    return sketches.delivery_lag_quantiles(read_table(spark, data_dir, "check_log"))


def _read_checks(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_checks(spark, table_path(data_dir, "word_checks"), period)
