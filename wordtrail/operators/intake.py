"""Intake rules: route checks and sentences, normalize text and reject non-Japanese sentences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.functions.text import has_japanese, normalize_text
from wordtrail.functions.times import timestamp_from_millis, utc_day
from wordtrail.operators.records import update_payload_fields, decode_feed, decode_log

# Event type, status and reason values used by clients and stored rows.
CHECK_EVENT_TYPE = "word_check"
ACCEPTED = "accepted"
REJECTED = "rejected"
ANALYZED = "analyzed"
NO_JAPANESE = "no_japanese"

# Destinations that intake routes events to.
CHECKS_DESTINATION = "word_checks"
SENTENCES_DESTINATION = "sentences"
RESULTS_DESTINATION = "sentence_results"

OUTCOMES = ("unreadable", "checks", "dropped", ACCEPTED, REJECTED)


def is_check() -> Column:
    """Return whether an event is a check. All other events, even untyped ones, are sentences."""
    return F.col("event_type").eqNullSafe(CHECK_EVENT_TYPE)


def validate_events(events: DataFrame) -> DataFrame:
    """Normalize each sentence's ``text`` and add its ``status`` and ``reason``.

    The status is null for checks and for sentences with no text left after normalization.
    """
    text = F.col("text")
    return (
        events.withColumn("text", F.when(~is_check(), normalize_text(text)))
        .withColumn(
            "status", F.when(has_japanese(text), ACCEPTED).when(text != "", REJECTED)
        )
        .withColumn("reason", F.when(F.col("status") == REJECTED, NO_JAPANESE))
    )


def route_events(feed: DataFrame) -> DataFrame:
    """Return the decoded, validated events to forward, with ``destination`` and ``msg_key``."""
    events = validate_events(
        decode_feed(feed, "event_type", "lemma", *schemas.SENTENCE_EVENT.names)
    )
    status = F.col("status")
    destination = F.when(is_check(), CHECKS_DESTINATION).when(
        status == ACCEPTED, SENTENCES_DESTINATION
    )
    return events.filter(is_check() | (F.col("text") != "")).withColumns(
        {
            "destination": destination.otherwise(RESULTS_DESTINATION),
            "msg_key": F.when(is_check(), F.col("lemma")).otherwise(F.col("id")),
        }
    )


def union_forwarded_events(
    checks: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Union the three intake logs, tagging each event with its ``destination``."""

    def decode_events(log: DataFrame, destination: str, *fields: str) -> DataFrame:
        routing_cols = F.lit(destination).alias("destination"), F.col("msg_key").cast(
            "string"
        )
        return decode_log(log, schemas.RESULT, *fields).select(
            "feed_seq", *routing_cols, *fields
        )

    fields = ("id", "text", "url", "ts", "status", "reason")
    return (
        decode_events(accepted, SENTENCES_DESTINATION, *fields)
        .union(decode_events(rejected, RESULTS_DESTINATION, *fields))
        .unionByName(
            decode_events(checks, CHECKS_DESTINATION, "id", "url", "ts"),
            allowMissingColumns=True,
        )
    )


def extract_checks(feed: DataFrame) -> DataFrame:
    """Extract checks from the feed in the check table schema, keeping ``feed_seq``."""
    events = decode_feed(feed, *schemas.CHECK_EVENT.names)
    return conform_checks(events.filter(is_check()), "feed_seq")


def conform_checks(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Conform events to the check table: drop transport fields, convert ``ts`` to a timestamp."""
    timestamp = timestamp_from_millis(F.col("ts"))
    return events.select(*keep_cols, "id", *schemas.CHECK_FIELDS, timestamp.alias("ts"))


def count_daily_outcomes(feed: DataFrame) -> DataFrame:
    """Count events by intake outcome for each UTC day of arrival."""
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(is_check(), "checks")
        .otherwise(F.coalesce("status", F.lit("dropped")))
    )
    return (
        validate_events(decode_feed(feed, "event_type", "text"))
        .select(utc_day(F.col("received_at")).alias("day"), outcome.alias("outcome"))
        .groupBy("day")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )


def fill_missing_id_and_ts(feed: DataFrame) -> DataFrame:
    """Return parseable events, defaulting a missing ``id`` to a UUID and ``ts`` to the load time.

    The generated values change on every evaluation, so write the result before using it.
    """
    filled = (
        decode_feed(feed, "id", "ts")
        .filter("readable")
        .select(
            *schemas.FEED.names,
            F.coalesce("id", F.expr("uuid()")).alias("id"),
            F.coalesce("ts", F.unix_millis(F.current_timestamp())).alias("ts"),
            F.col("id").isNull().alias("id_stamped"),
            F.col("ts").isNull().alias("ts_stamped"),
        )
    )
    payload = F.col("payload")
    needs_update = F.col("id_stamped") | F.col("ts_stamped")
    return filled.withColumn(
        "payload",
        F.when(needs_update, update_payload_fields(payload, "id", "ts")).otherwise(
            payload
        ),
    )
