"""Ingestion queries that route the feed, count outcomes and prepare events for loading."""

from pyspark.sql import DataFrame, SparkSession

from wordtrail import schemas
from wordtrail.jobs import publishing
from wordtrail.operators import intake
from wordtrail.operators.records import decode_feed
from wordtrail.plans.inputs import replay_to_landing_feed
from wordtrail.session import scratch_path
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.feed import Feed
from wordtrail.sources.keyed import result_table
from wordtrail.sources.logs import FileLog
from wordtrail.sources.snapshots import Snapshots
from wordtrail.streaming import Run
from wordtrail.streaming.sentences import start_intake


def intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed in a streaming job and return the events written to the output logs."""
    work_dir = scratch_path(spark, "intake")
    check_log = FileLog(spark, f"{work_dir}/check_log")
    sentence_log = FileLog(spark, f"{work_dir}/sentence_log")
    rejection_log = FileLog(spark, f"{work_dir}/rejection_log")
    results = result_table(spark, f"{work_dir}/sentence_results")
    feed = replay_to_landing_feed(spark, data_dir)
    run = Run(f"{work_dir}/progress")
    start_intake(
        feed, check_log, sentence_log, results, run, rejection_log
    ).awaitTermination()
    return intake.union_forwarded_events(
        check_log.read(), sentence_log.read(), rejection_log.read()
    )


def intake_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day by outcome: check, accepted, rejected, dropped or unreadable."""
    return intake.count_daily_outcomes(read_table(spark, data_dir, "event_feed"))


def stamp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing event IDs and timestamps to prepare a bulk load."""
    target = Snapshots(spark, scratch_path(spark, "stamped-events"))
    filled_events = publishing.stamp_events(
        read_table(spark, data_dir, "event_feed"), target
    )
    return filled_events.select("feed_seq", "id", "ts", "id_stamped", "ts_stamped")


def emit_word_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve raw taps into check events, write them to a JSON feed and return the decoded feed."""
    feed = Feed(spark, scratch_path(spark, "emitted-checks"))
    taps = read_table(spark, data_dir, "token_taps")
    publishing.emit_checks(taps, read_table(spark, data_dir, "sentence_results"), feed)
    fields = schemas.CHECK_EVENT.names
    return decode_feed(feed.read(), *fields).select(*fields)
