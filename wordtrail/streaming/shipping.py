"""Stream upserts into the result, check and recommendation tables from their logs.

A message's log offset is its version, so the last write wins regardless of client timestamps or
batch order. These jobs are stateless.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtrail import schemas
from wordtrail.operators.intake import conform_checks
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.session import repartition_small_input
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import VERSION_COLUMN, KeyedTable
from wordtrail.sources.logs import Log
from wordtrail.streaming.runner import Run


def start_shipping_results(log: Log, table: KeyedTable, run: Run) -> StreamingQuery:
    """Upsert analysis results by sentence id, without modifying them.

    The intake job writes rejections to the same table in feed order. Results derived from the feed
    are therefore versioned by ``feed_seq``, and all others by their log offset.
    """
    version = F.coalesce("feed_seq", "log_offset")
    return _start_upsert_stream(
        log, partial(decode_log, schema=schemas.RESULT), table, run, version
    )


def start_shipping_checks(log: Log, table: KeyedTable, run: Run) -> StreamingQuery:
    """Upsert typed checks by click id, deduplicating redelivered clicks."""

    def parse_checks(messages_df: DataFrame) -> DataFrame:
        return conform_checks(
            decode_log(messages_df, schemas.CHECK_EVENT), "log_offset"
        )

    return _start_upsert_stream(log, parse_checks, table, run)


def start_shipping_lists(log: Log, table: KeyedTable, run: Run) -> StreamingQuery:
    """Upsert recommendation lists by user. Users absent from a training run keep their last list."""
    return _start_upsert_stream(
        log, partial(decode_log, schema=schemas.WORD_LIST), table, run
    )


def _start_upsert_stream(
    log: Log,
    parse_messages: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    run: Run,
    version: Column | None = None,
) -> StreamingQuery:
    version = F.col("log_offset") if version is None else version

    def upsert_batch(messages_df: DataFrame, batch: Batch) -> None:
        valid_df = parse_messages(repartition_small_input(messages_df)).filter(
            all_not_null(*table.key)
        )
        updates_df = valid_df.select(*table.schema.names, version.alias(VERSION_COLUMN))
        table.upsert(updates_df, batch)
        run.show(updates_df)

    return run.start(log.stream(), upsert_batch)
