"""Approximate aggregations using mergeable sketches that each task builds independently."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    Period,
    get_bucket_index,
    utc_day,
)
from wordtrail.operators.audits import delivery_lag
from wordtrail.operators.records import decode_log, all_not_null

# The count error of a frequent-items sketch with m counters is at most this factor times N / m.
FREQUENT_ITEMS_ERROR = 3.5
# 2**14 registers give a standard error of about 0.8% on distinct counts.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LAG_PERCENTILES = (50, 90, 99)


def heavy_hitter_words(
    checks: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return every word with at least ``share`` of all checks, and none below ``share - error``.

    Counts are accurate to within ``error`` times the total. The sketch is sized for half that
    error, so a threshold of ``share - error / 2`` satisfies both bounds.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share.")
    num_counters = math.ceil(2 * FREQUENT_ITEMS_ERROR / error)
    max_items = min(math.ceil(1 / (share - error)), num_counters)
    frequent_items = F.call_function(
        "approx_top_k", "lemma", F.lit(max_items), F.lit(num_counters)
    )
    return (
        checks.filter(all_not_null("lemma"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total"))
        .select(F.inline("frequent"), "total")
        .filter(F.col("count") >= (share - error / 2) * F.col("total"))
        .select(F.col("item").alias("lemma"), F.col("count").alias("estimated_checks"))
    )


def active_learners(
    checks: DataFrame, period: Period, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count checks and estimate active users over trailing windows, per UTC day of the period.

    One HyperLogLog sketch is built per day, and each window is a union of those sketches.
    """
    days = period.buckets(DAY)
    lookback_days = max(window_days) - 1
    scan_period = Period(
        EPOCH + (days.start - lookback_days) * DAY,
        EPOCH + days.stop * DAY - MICROSECOND,
    )
    # Hash the IDs because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION)
    age = F.col("age")
    daily_sketches = (
        checks.filter(all_not_null("user_id") & scan_period.contains(F.col("ts")))
        .groupBy(get_bucket_index(F.col("ts"), DAY).alias("active_day"))
        .agg(F.count("*").alias("checks"), user_sketch.alias("users"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))).alias("age"))
        .withColumn("day", F.col("active_day") + age)
        .filter(F.col("day").between(days[0], days[-1]))
    )
    date_spine = checks.sparkSession.range(days.start, days.stop, numPartitions=1).toDF(
        "day"
    )
    unions = {
        span: F.hll_union_agg(F.when(age < span, F.col("users")), True)
        for span in window_days
    }
    return (
        daily_sketches.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
        .agg(
            F.sum(F.when(age == 0, F.col("checks")).otherwise(0)).alias("checks"),
            *(
                F.hll_sketch_estimate(u).alias(f"users_{span}d")
                for span, u in unions.items()
            ),
        )
    )


def delivery_lag_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of click delivery lag, grouped by the UTC day of ``logged_at``."""
    fractions = [percent / 100 for percent in LAG_PERCENTILES]
    quantiles = (
        F.col("lags")[i].alias(f"p{p}_ms") for i, p in enumerate(LAG_PERCENTILES)
    )
    return (
        decode_log(log, schemas.CHECK_EVENT, "ts")
        .filter(all_not_null("ts"))
        .groupBy(utc_day(F.col("logged_at")).alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx(delivery_lag(), fractions, QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .select("day", "messages", *quantiles)
    )
