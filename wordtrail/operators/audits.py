"""Data quality audits: message validation, table reconciliation and result latency."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtrail import schemas
from wordtrail.functions.times import utc_day
from wordtrail.operators.intake import REJECTED
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.operators.sequences import (
    integer_blocks,
    sum_of,
    with_preceding_aggregates,
)
from wordtrail.session import materialize

# How long a client polls for an analysis before timing out.
CLIENT_TIMEOUT_MS = 30_000


class MessageRules(NamedTuple):
    """Validation rules for a log's messages: required id, content, timestamp and routing key."""

    schema: StructType
    id_field: str
    content_fields: tuple[str, ...]
    key_field: str


LOG_RULES = {
    "sentence_log": MessageRules(schemas.SENTENCE_EVENT, "id", ("text",), "id"),
    "check_log": MessageRules(schemas.CHECK_EVENT, "id", ("user_id", "lemma"), "lemma"),
    "result_log": MessageRules(schemas.RESULT, "id", ("tokens",), "id"),
    "rec_log": MessageRules(schemas.WORD_LIST, "user_id", ("recs",), "user_id"),
}


def find_invalid_messages(log: DataFrame, rules: MessageRules) -> DataFrame:
    """Return the raw messages that fail validation, with the first failed rule as ``fault``."""
    ts_fields = ["ts"] if "ts" in rules.schema.names else []
    messages = decode_log(
        log, rules.schema, rules.id_field, *rules.content_fields, *ts_fields
    )
    violation = (
        F.when(~F.col("readable"), "unreadable")
        .when(~all_not_null(rules.id_field), "no_id")
        .when(~all_not_null(*rules.content_fields), "no_content")
        .when(~all_not_null(*ts_fields) if ts_fields else F.lit(False), "no_time")
        .when(
            ~F.col("msg_key").eqNullSafe(F.col(rules.key_field).cast("binary")),
            "wrong_key",
        )
    )
    return messages.select(*log.columns, violation.alias("fault")).filter(
        all_not_null("fault")
    )


def validate_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the invalid messages from all logs. Log names must be keys of ``LOG_RULES``."""
    invalid_dfs = (
        find_invalid_messages(log, LOG_RULES[name]).select(
            F.lit(name).alias("log_name"), "*"
        )
        for name, log in logs.items()
    )
    return reduce(DataFrame.unionByName, invalid_dfs)


def reconcile_checks(log: DataFrame, checks: DataFrame) -> DataFrame:
    """Compare the latest delivery of each logged click with its row in the check table."""
    fields = (*schemas.CHECK_FIELDS, "ts")
    logged = (
        decode_log(log, schemas.CHECK_EVENT, "id", *fields)
        .filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("deliveries"),
            F.max_by(F.struct(*fields), "log_offset").alias("sent"),
        )
    )
    stored = checks.withColumn("ts", F.unix_millis("ts")).select(
        "id", F.struct(*fields).alias("stored")
    )
    changed_fields = (
        F.when(
            all_not_null("stored")
            & ~F.col("sent")[name].eqNullSafe(F.col("stored")[name]),
            name,
        )
        for name in fields
    )
    state = F.when(~all_not_null("stored"), "missing").when(
        F.col("changed_fields") == "", "same"
    )
    return (
        logged.join(stored, "id", "left")
        .withColumn("changed_fields", F.concat_ws(",", *changed_fields))
        .select(
            "id",
            "deliveries",
            state.otherwise("changed").alias("state"),
            "changed_fields",
        )
    )


def audit_check_links(checks: DataFrame, results: DataFrame) -> DataFrame:
    """Return checks inconsistent with the sentence they reference, with the first problem found."""
    sentences = results.select(
        F.col("id").alias("sentence_id"),
        "status",
        F.col("tokens.surface").alias("surfaces"),
        F.col("ts").alias("submitted_ms"),
    )
    has_tokens = F.coalesce(F.size("surfaces") > 0, F.lit(False))
    has_surface = F.coalesce(
        F.array_contains("surfaces", F.col("surface")), F.lit(False)
    )
    problem = (
        F.when(~all_not_null("status"), "no_sentence")
        .when((F.col("status") == REJECTED) | ~has_tokens, "not_analyzed")
        .when(~has_surface, "no_token")
        .when(F.unix_millis("ts") < F.col("submitted_ms"), "before_sentence")
    )
    joined = checks.join(sentences, "sentence_id", "left")
    return joined.select("id", "sentence_id", problem.alias("problem")).filter(
        all_not_null("problem")
    )


def result_timeouts(log: DataFrame, timeout_ms: int = CLIENT_TIMEOUT_MS) -> DataFrame:
    """Compute daily timeout counts and exact latency quantiles for each sentence's first result."""
    latency, count = F.col("wait"), F.col("count")
    latencies = materialize(
        decode_log(log, schemas.RESULT, "id", "ts")
        .filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            *(F.min_by(name, "log_offset").alias(name) for name in ("logged_at", "ts"))
        )
        .filter(all_not_null("ts"))
        .groupBy(utc_day(F.col("logged_at")).alias("day"), delivery_lag().alias("wait"))
        .count()
    )
    daily_totals = latencies.groupBy("day").agg(
        F.sum(count).alias("results"),
        F.sum(F.when(latency < 0, count).otherwise(0)).alias("clock_errors"),
        F.sum(F.when(latency > timeout_ms, count).otherwise(0)).alias("timed_out"),
    )
    cumulative = with_preceding_aggregates(
        latencies, ["day"], [latency], integer_blocks(latency), shorter=sum_of(count)
    )

    def compute_percentile(percent: int) -> Column:
        rank = F.col("shorter") + count - F.col("clock_errors")
        meets_threshold = (
            rank * 100 >= (F.col("results") - F.col("clock_errors")) * percent
        )
        return F.min(F.when((latency >= 0) & meets_threshold, latency))

    # Safe to broadcast: days come from the log's own clock, so its age bounds the row count.
    return (
        cumulative.join(F.broadcast(daily_totals), "day")
        .groupBy(*daily_totals.columns)
        .agg(
            compute_percentile(50).alias("median_ms"),
            compute_percentile(95).alias("p95_ms"),
        )
    )


def delivery_lag() -> Column:
    """Return the milliseconds from ``ts`` to ``logged_at``, clamped to the BIGINT range."""
    overflow_bound = F.when(F.col("ts") < 0, 2**63 - 1).when(F.col("ts") > 0, -(2**63))
    return F.coalesce(
        F.try_subtract(F.unix_millis("logged_at"), F.col("ts")), overflow_bound
    )


def table_counts(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return a row count and sample key per table. Each input must contain only its key column."""
    counts = (
        table.toDF("key").agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min("key").alias("sample_key"),
        )
        for name, table in keys_by_table.items()
    )
    return reduce(DataFrame.unionByName, counts)
