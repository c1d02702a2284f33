"""Vocabulary retention metrics based on the time between repeat lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.functions.times import DAY, Period, get_bucket_index
from wordtrail.operators.records import all_not_null


def aggregate_lookup_days(checks: DataFrame) -> DataFrame:
    """Count ``checks`` and collect the sorted, distinct UTC ``day_numbers`` per user and word.

    The array size is bounded by the number of days, regardless of click volume.
    """
    day = get_bucket_index(F.col("ts"), DAY).cast("int")
    return (
        checks.filter(all_not_null("user_id", "lemma", "ts"))
        .groupBy("user_id", "lemma")
        .agg(
            F.count("*").alias("checks"),
            F.sort_array(F.collect_set(day)).alias("day_numbers"),
        )
    )


def forgotten_words(checks: DataFrame) -> DataFrame:
    """Return the words each user checked on multiple days, with the gaps between those days."""
    days = F.col("day_numbers")
    num_gaps = F.size(days) - 1
    gaps = F.zip_with(
        F.slice(days, 1, num_gaps), F.slice(days, 2, num_gaps), lambda a, b: b - a
    )
    return (
        aggregate_lookup_days(checks)
        .filter(num_gaps > 0)
        .select(
            "user_id",
            "lemma",
            "checks",
            F.size(days).alias("days"),
            F.date_from_unix_date(F.array_min(days)).alias("first_day"),
            F.date_from_unix_date(F.array_max(days)).alias("last_day"),
            F.array_max(gaps).alias("longest_gap_days"),
            F.element_at(gaps, -1).alias("last_gap_days"),
        )
    )


def forgetting_curve(checks: DataFrame, period: Period) -> DataFrame:
    """Estimate the share of words not yet looked up again, by days elapsed (Kaplan-Meier).

    A word that is never looked up again is right-censored at the end of the period.
    """
    period_days = period.buckets(DAY)
    first_day = F.get("day_numbers", 0)
    second_day = F.get("day_numbers", 1)
    durations = aggregate_lookup_days(
        checks.filter(period.contains(F.col("ts")))
    ).select(
        (F.coalesce(second_day, F.lit(period_days[-1])) - first_day).alias("gap_days"),
        F.lit(1).alias("ended"),
        second_day.isNotNull().alias("looked_up"),
    )
    all_gaps = checks.sparkSession.range(1, len(period_days), numPartitions=1)
    risk_table = (
        durations.filter(F.col("gap_days") > 0)
        .union(all_gaps.select(F.col("id").cast("int"), F.lit(0), F.lit(False)))
        .groupBy("gap_days")
        .agg(F.sum("ended").alias("ended"), F.count_if("looked_up").alias("relookups"))
        .withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("gap_days"))))
    )
    daily_survival = 1 - F.coalesce(F.try_divide("relookups", "at_risk"), F.lit(0.0))
    survival = F.product(daily_survival).over(Window.orderBy("gap_days"))
    return risk_table.select(
        "gap_days", "at_risk", "relookups", survival.alias("remembered")
    )
