"""Attribute clicks to sentences within a time window around each delivery.

A sentence can have many deliveries and many clicks, so joining them would be many-to-many.
Instead, time is bucketed into slots as long as the full window. Each click's window then spans two
slots: from its *rising* edge to the end of one slot, and from the start of the next slot to its
*falling* edge. A delivery's counts come from two running sums within its own slot.

All timestamps are epoch microseconds, stored in the ``at`` column.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.functions.text import has_japanese
from wordtrail.functions.times import MICROSECOND, floor_div
from wordtrail.operators.intake import is_check
from wordtrail.operators.records import decode_feed, all_not_null
from wordtrail.operators.sequences import min_of, sum_of, with_preceding_aggregates

ATTRIBUTION_WINDOW = timedelta(minutes=30)
SLOT_KEY = ["sentence_id", "slot"]
# Aggregate each slot in blocks of about one second to limit skew from heavily clicked sentences.
BLOCK_BITS = 20


def extract_engagement_events(feed: DataFrame) -> DataFrame:
    """Extract accepted sentences and clicks from a feed. Only clicks have a ``check_id``."""
    return (
        decode_feed(feed, "event_type", "id", "text", "sentence_id", "lemma")
        .filter(all_not_null("id") & (is_check() | has_japanese(F.col("text"))))
        .select(
            "feed_seq",
            F.when(is_check(), F.col("sentence_id"))
            .otherwise(F.col("id"))
            .alias("sentence_id"),
            F.when(is_check(), F.col("id")).alias("check_id"),
            "lemma",
            F.unix_micros("received_at").alias("at"),
        )
        .filter(all_not_null("sentence_id"))
    )


def assign_slots(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Assign each delivery to its slot and each click to both slots that its window spans.

    ``side`` is -1 for a click's rising edge, 1 for its falling edge and 0 for a delivery. ``edge``
    is the inclusive start or end of the click's attribution window, or the delivery time.
    """
    window_micros = window // MICROSECOND
    sides = F.when(all_not_null("check_id"), F.lit([-1, 1])).otherwise(F.lit([0]))
    return (
        events.select("*", F.explode(sides).alias("side"))
        .withColumn("edge", F.col("at") + F.col("side").cast("bigint") * window_micros)
        .withColumn("slot", floor_div(F.col("edge"), 2 * window_micros))
    )


def sentence_engagement(slotted_events: DataFrame) -> DataFrame:
    """Count distinct clicks and words in each delivery's window and find the earliest click."""
    side, edge = F.col("side"), F.col("edge")
    # Sum rising edges forward in time and falling edges backward. Deliveries are in both passes.
    directions = F.when(side == 0, F.lit([-1, 1])).otherwise(F.array(-side))
    edge_counts = (
        slotted_events.select(*SLOT_KEY, "side", "edge", "at")
        .unionByName(
            _distinct_value_edges(slotted_events.filter(side != 0)),
            allowMissingColumns=True,
        )
        .withColumn("direction", F.explode(directions))
        .groupBy(*SLOT_KEY, "direction", "side", "edge")
        .agg(
            F.min(F.when(side != 0, F.col("at"))).alias("at"),
            F.count_if(F.col("field") == "check_id").alias("new_checks"),
            F.count_if(F.col("field") == "lemma").alias("new_words"),
        )
    )
    sort_key = F.col("direction") * edge
    cumulative = with_preceding_aggregates(
        edge_counts,
        group=[*SLOT_KEY, "direction"],
        order=[sort_key, side == 0],
        blocks=[F.shiftright(sort_key, BLOCK_BITS)],
        checks=sum_of(F.col("new_checks")),
        words=sum_of(F.col("new_words")),
        first_click=min_of(F.col("at")),
    )
    first_check_ms = floor_div(F.min("first_click"), 1000) - floor_div(edge, 1000)
    totals = F.sum("checks").alias("checks"), F.sum("words").alias("words")
    grouped = cumulative.filter(side == 0).groupBy("sentence_id", "edge")
    return (
        slotted_events.filter(side == 0)
        .join(
            grouped.agg(*totals, first_check_ms.alias("first_check_ms")),
            ["sentence_id", "edge"],
        )
        .select("feed_seq", "sentence_id", "checks", "words", "first_check_ms")
    )


def _distinct_value_edges(clicks: DataFrame) -> DataFrame:
    """Deduplicate to at most one rising and one falling edge per slot and click id or lemma.

    The two intervals never overlap, so no value is counted twice.
    """
    side, edge = F.col("side"), F.col("edge")
    rising_edge = F.when(all_not_null("rises"), F.greatest("rises", F.col("falls") + 1))
    return (
        clicks.unpivot(
            [*SLOT_KEY, "side", "edge"], ["check_id", "lemma"], "field", "value"
        )
        .filter(all_not_null("value"))
        .groupBy(*SLOT_KEY, "field", "value")
        .agg(
            F.min(F.when(side < 0, edge)).alias("rises"),
            F.max(F.when(side > 0, edge)).alias("falls"),
        )
        .select(
            *SLOT_KEY,
            "field",
            F.stack(F.lit(2), F.lit(-1), rising_edge, F.lit(1), "falls").alias(
                "side", "edge"
            ),
        )
        .filter(all_not_null("edge"))
    )
