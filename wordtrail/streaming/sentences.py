"""Sentence pipeline: an intake job, an analysis job, and a job that combines both."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtrail import schemas
from wordtrail.operators import analysis, intake
from wordtrail.operators.records import (
    update_payload_fields,
    encode,
    all_not_null,
    to_messages,
)
from wordtrail.operators.tokenizers import Tokenizer
from wordtrail.session import run_concurrently, repartition_small_input
from wordtrail.sources.feed import Feed
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import VERSION_COLUMN, KeyedTable
from wordtrail.sources.logs import Log
from wordtrail.streaming.runner import Run, pinned


def start_intake(
    feed: Feed,
    check_log: Log,
    sentence_log: Log,
    results: KeyedTable,
    run: Run,
    rejection_log: Log | None = None,
) -> StreamingQuery:
    """Route checks and accepted sentences to their logs, and rejections to the result table.

    Checks are forwarded unchanged. Accepted sentences are forwarded with their cleaned text, status
    and any other fields the client sent. The result table keeps one row per id, whereas
    ``rejection_log`` receives every rejected event, including redeliveries and those without an id.
    """
    payload = F.col("payload")
    destination = F.col("destination")
    cleaned_payload = update_payload_fields(
        payload, *schemas.SENTENCE_EVENT.names, "status", "reason"
    )

    def route_batch(events_df: DataFrame, batch: Batch) -> None:
        def build_messages(destination_name: str, value: Column) -> DataFrame:
            return to_messages(
                events_df.filter(destination == destination_name),
                "msg_key",
                value,
                "feed_seq",
            )

        rejected_df = analysis.build_rejected_results(
            events_df.withColumnRenamed("feed_seq", VERSION_COLUMN), VERSION_COLUMN
        )
        writes = [
            partial(
                check_log.append,
                build_messages(intake.CHECKS_DESTINATION, payload),
                batch,
            ),
            partial(
                sentence_log.append,
                build_messages(intake.SENTENCES_DESTINATION, cleaned_payload),
                batch,
            ),
            partial(results.upsert, rejected_df, batch),
        ]
        if rejection_log:
            rejection_messages_df = build_messages(
                intake.RESULTS_DESTINATION, cleaned_payload
            )
            writes.append(partial(rejection_log.append, rejection_messages_df, batch))
        with pinned(events_df):
            run_concurrently(events_df.sparkSession, writes, at_once=len(writes))
            run.show(
                events_df.select(
                    "feed_seq", "destination", "msg_key", "status", "payload"
                )
            )

    return run.start(intake.route_events(feed.stream()), route_batch)


def start_analysis(
    sentence_log: Log, result_log: Log, tokenizer: Tokenizer, run: Run
) -> StreamingQuery:
    """Publish one result for every message in the sentence log, including malformed ones."""

    def analyze_batch(messages_df: DataFrame, batch: Batch) -> None:
        results_df = analysis.analyze(
            analysis.parse_sentences(repartition_small_input(messages_df)), tokenizer
        )
        value = encode(*analysis.ANALYSIS_FIELDS)
        result_log.append(to_messages(results_df, "id", value, "log_offset"), batch)
        run.show(results_df)

    return run.start(sentence_log.stream(), analyze_batch)


def start_sentence_flow(
    feed: Feed, results: KeyedTable, tokenizer: Tokenizer, run: Run
) -> StreamingQuery:
    """Update the result table directly from the feed, without intermediate logs."""

    def upsert_batch(events_df: DataFrame, batch: Batch) -> None:
        routed_df = intake.route_events(repartition_small_input(events_df)).filter(
            all_not_null("id", "status")
        )
        columns = ("id", "text", "url", "title", "ts", "status", "reason")
        with pinned(
            routed_df.select(F.col("feed_seq").alias(VERSION_COLUMN), *columns)
        ) as sentences_df:
            results_df = analysis.build_results(sentences_df, tokenizer, VERSION_COLUMN)
            results.upsert(results_df, batch)
            run.show(results_df)

    return run.start(feed.stream(), upsert_batch)
