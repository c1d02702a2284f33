"""Jobs that publish data to the dashboard, to learners, or back to the feed or a log."""

from pyspark.sql import DataFrame

from wordtrail import schemas
from wordtrail.functions.times import Period
from wordtrail.operators import dashboard, intake, learners, lookups
from wordtrail.operators.records import encode, to_messages
from wordtrail.sources.delimited import read_delimited, write_delimited
from wordtrail.sources.feed import Feed
from wordtrail.sources.keyed import VERSION_COLUMN
from wordtrail.sources.logs import Log
from wordtrail.sources.snapshots import Snapshots


def refresh_dashboard(
    checks: DataFrame, period: Period, target: Snapshots
) -> DataFrame:
    """Atomically replace all panels, one ``panel=<name>`` partition each, and return their rows."""
    return target.publish_table(
        dashboard.build_all_panels(checks, period), partition_by=["panel"]
    )


def export_flashcards(
    checks: DataFrame, results: DataFrame, target: Snapshots, delimiter: str = ","
) -> DataFrame:
    """Export every user's flashcards as delimited text, then read back and return the rows."""
    cards = learners.flashcards(checks, results)
    path = target.publish(
        lambda version_path: write_delimited(cards, version_path, delimiter)
    )
    return read_delimited(target.spark, path, cards.schema, delimiter)


def emit_checks(taps: DataFrame, results: DataFrame, feed: Feed) -> None:
    """Convert taps to check events and append them to a feed for ingestion."""
    checks = lookups.checks_from_taps(taps, results)
    feed.append(checks.select(encode(*schemas.CHECK_EVENT.names).alias("payload")))


def stamp_events(events: DataFrame, target: Snapshots) -> DataFrame:
    """Write feed rows with missing IDs and timestamps filled in, and return the written rows.

    The resulting snapshot can be read as a Parquet feed.
    """
    return target.publish_table(intake.fill_missing_id_and_ts(events))


def republish_results(results: DataFrame, log: Log) -> None:
    """Publish every stored result, so the table can be rebuilt elsewhere by replaying the log.

    If present, ``row_version`` is used as ``feed_seq`` to preserve ordering among feed events.
    """
    sequenced_results = results.withColumnRenamed(VERSION_COLUMN, "feed_seq")
    log.append(to_messages(sequenced_results, "id", encode(*schemas.RESULT.names)))
