"""Sessionize each user's clicks by inactivity gap.

Time is bucketed into slots as long as the session gap, so all of a user's clicks in one slot share
a session. The per-user window sorts only one row per slot: at most 48 a day for a 30-minute gap,
regardless of click volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtrail.functions.times import MICROSECOND, get_bucket_index
from wordtrail.operators.records import all_not_null
from wordtrail.session import materialize

SESSION_GAP = timedelta(minutes=30)
SESSION = ["user_id", "session_number"]


def with_slot(clicks: DataFrame, gap: timedelta) -> DataFrame:
    """Add the ``slot`` that each click's ``ts`` falls into."""
    return clicks.withColumn("slot", get_bucket_index(F.col("ts"), gap))


def aggregate_slot_spans(clicks: DataFrame) -> DataFrame:
    """Compute the click count and the first and last click times per user and slot."""
    return clicks.groupBy("user_id", "slot").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("checks"),
    )


def assign_session_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_number``, shared by spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    idle_micros = F.unix_micros("started_at") - F.unix_micros(last_end)
    return (
        spans.withColumn(
            "opens", F.when(idle_micros <= gap // MICROSECOND, 0).otherwise(1)
        )
        .withColumn("session_number", F.sum("opens").over(window).cast("int"))
        .drop("opens")
    )


def study_sessions(checks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, counting distinct sentences, words and words new to the user."""
    clicks = with_slot(checks.filter(all_not_null("user_id", "ts")), gap)
    slots = materialize(assign_session_numbers(aggregate_slot_spans(clicks), gap))
    sessions = slots.groupBy(*SESSION).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("checks").alias("checks"),
    )
    is_word = F.col("field") == "lemma"
    item_key = ["user_id", "field", "value"]
    first_session = F.min("session_number").over(Window.partitionBy(*item_key))
    item_counts = (
        clicks.unpivot(["user_id", "slot"], ["sentence_id", "lemma"], "field", "value")
        .filter(all_not_null("value"))
        .distinct()
        .join(slots, ["user_id", "slot"])
        .select(*item_key, "session_number")
        # Each item has at most one row per slot. The distinct and the window reuse this shuffle.
        .repartition(*item_key)
        .distinct()
        .withColumn("is_new", F.col("session_number") == first_session)
        .groupBy(*SESSION)
        .agg(
            F.count_if(~is_word).alias("sentences"),
            F.count_if(is_word).alias("words"),
            F.count_if(is_word & F.col("is_new")).alias("new_words"),
        )
    )
    return sessions.join(item_counts, SESSION, "left").fillna(
        0, ["sentences", "words", "new_words"]
    )
