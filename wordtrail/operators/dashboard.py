"""Aggregations for the lookup dashboard panels."""

from datetime import timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.functions.times import (
    DAY,
    EPOCH,
    Period,
    get_bucket_index,
    get_bucket_start,
    utc_minute_label,
)
from wordtrail.operators.ranking import count_by, top_k, top_k_per_group
from wordtrail.operators.records import all_not_null

# Row limits for the ranked panels.
TOP_WORDS = 50
TOP_CONJUGATIONS = 20
TOP_CLASSES = 15


def filter_checks(
    checks: DataFrame, period: Period, user_id: str | None = None
) -> DataFrame:
    """Filter checks by period and, optionally, by user."""
    in_period = checks.filter(period.contains(F.col("ts")))
    return (
        in_period if user_id is None else in_period.filter(F.col("user_id") == user_id)
    )


def top_values(checks: DataFrame, field: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a field, breaking ties by ascending value."""
    return top_k(count_by(checks, field), [F.desc("checks"), field], k)


def top_words(
    checks: DataFrame, period: Period, user_id: str | None = None, k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most-checked words."""
    return top_values(filter_checks(checks, period, user_id), "lemma", k)


def top_conjugations(
    checks: DataFrame,
    period: Period,
    user_id: str | None = None,
    k: int = TOP_CONJUGATIONS,
    include_base_form: bool = True,
) -> DataFrame:
    """Return the ``k`` most-checked full conjugation chains. ``''`` denotes the base form."""
    filtered = filter_checks(checks, period, user_id)
    if not include_base_form:
        filtered = filtered.filter(F.col("conjugation") != "")
    return top_values(filtered, "conjugation", k)


def pos_distribution(
    checks: DataFrame, period: Period, k: int = TOP_CLASSES
) -> DataFrame:
    """Return the most-checked parts of speech, each with its share of the top ``k`` total."""
    top_pos = top_values(filter_checks(checks, period), "pos_en", k)
    return top_pos.withColumn(
        "share", F.col("checks") / F.sum("checks").over(Window.partitionBy())
    )


def checks_over_time(
    checks: DataFrame,
    period: Period,
    user_id: str | None = None,
    width: timedelta | None = None,
) -> DataFrame:
    """Count checks per time bucket overlapping the period, including empty buckets."""
    width = width or period.chart_width()
    filtered = filter_checks(checks, period, user_id)
    counts = _histogram(
        filtered, get_bucket_index(F.col("ts"), width), period.buckets(width)
    )
    return counts.select(
        get_bucket_start(F.col("bucket"), width).alias("bucket_start"), "checks"
    )


def daily_checks(
    checks: DataFrame, period: Period, time_zone: str = "UTC"
) -> DataFrame:
    """Count checks per calendar day in the viewer's time zone and add the period total."""
    first_day, last_day = (
        (bound.astimezone(ZoneInfo(time_zone)).date() - EPOCH.date()).days
        for bound in (period.start, period.end)
    )
    local_day = get_bucket_index(F.from_utc_timestamp("ts", time_zone), DAY)
    return _histogram(
        filter_checks(checks, period), local_day, range(first_day, last_day + 1)
    ).select(
        F.date_from_unix_date(F.col("bucket").cast("int")).alias("day"),
        "checks",
        F.sum("checks").over(Window.partitionBy()).alias("total_checks"),
    )


def study_hours(checks: DataFrame, period: Period, time_zone: str = "UTC") -> DataFrame:
    """Count checks for all 168 hours of the week in ``time_zone``; ``weekday`` 1 is Monday."""
    local_hour = get_bucket_index(
        F.from_utc_timestamp("ts", time_zone), timedelta(hours=1)
    )
    hour_of_week = F.pmod(local_hour + 24 * EPOCH.weekday(), F.lit(7 * 24))
    return _histogram(
        filter_checks(checks, period), hour_of_week, range(7 * 24)
    ).select(
        (F.col("bucket") / 24 + 1).cast("int").alias("weekday"),
        (F.col("bucket") % 24).cast("int").alias("hour"),
        "checks",
    )


def total_checks(checks: DataFrame, period: Period) -> DataFrame:
    """Return a single row with the number of checks in the period."""
    return filter_checks(checks, period).agg(F.count("*").alias("checks"))


def distinct_learners(checks: DataFrame) -> DataFrame:
    """Return the distinct user ids for the dashboard's user filter."""
    return checks.filter(all_not_null("user_id")).select("user_id").distinct()


def build_all_panels(checks: DataFrame, period: Period) -> DataFrame:
    """Build every global panel, plus the filterable panels per user, in a single scan."""
    width = period.chart_width()
    limits = {
        "words": TOP_WORDS,
        "conjugations": TOP_CONJUGATIONS,
        "time": len(period.buckets(width)),
        "pos": TOP_CLASSES,
        "total": 1,
    }
    panel, bucket = F.col("panel"), F.col("bucket")
    time_bucket = F.when(panel == "time", bucket).cast("bigint")
    ranked = top_k_per_group(
        _panel_counts(filter_checks(checks, period), width),
        ["scope", "user_id", "panel"],
        [time_bucket, F.desc("checks"), bucket],
        max(limits.values()),
    )
    limit = F.create_map(*(F.lit(item) for entry in limits.items() for item in entry))[
        panel
    ]
    label = F.when(
        panel == "time", utc_minute_label(get_bucket_start(time_bucket, width))
    )
    return ranked.filter(F.col("rank") <= limit).withColumn(
        "bucket", label.otherwise(bucket)
    )


def _panel_counts(checks: DataFrame, width: timedelta) -> DataFrame:
    """Count checks by scope, user, panel and bucket. Empty input still yields a total row."""
    user_panels = {
        "words": F.col("lemma"),
        "conjugations": F.col("conjugation"),
        "time": get_bucket_index(F.col("ts"), width).cast("string"),
    }
    all_panels = user_panels | {"pos": F.col("pos_en"), "total": F.lit("")}

    def build_entry(scope: str, user_id: Column, panel: str, weight: int) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            user_id.alias("user_id"),
            F.lit(panel).alias("panel"),
            all_panels[panel].alias("bucket"),
            F.lit(weight).alias("weight"),
        )

    entries = F.array(
        *(build_entry("all", F.lit(""), panel, 1) for panel in all_panels),
        *(build_entry("user", F.col("user_id"), panel, 1) for panel in user_panels),
    )
    zero_total = F.array(build_entry("all", F.lit(""), "total", 0))
    return (
        checks.select(F.inline(entries))
        .unionByName(checks.sparkSession.range(0, 1, 1, 1).select(F.inline(zero_total)))
        .filter(all_not_null("user_id", "bucket"))
        .groupBy("scope", "user_id", "panel", "bucket")
        .agg(F.sum("weight").alias("checks"))
    )


def _histogram(checks: DataFrame, bucket: Column, buckets: range) -> DataFrame:
    """Count checks per ``bucket`` index, filling empty buckets with 0."""
    spine = checks.sparkSession.range(buckets.start, buckets.stop, numPartitions=1)
    return (
        checks.select(bucket.alias("bucket"), F.lit(1).alias("weight"))
        .union(spine.select("id", F.lit(0)))
        .groupBy("bucket")
        .agg(F.sum("weight").alias("checks"))
    )
