"""Queries for log shipping, key lookups, and store audits and maintenance."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.jobs import maintenance, publishing
from wordtrail.operators import audits, lists, lookups
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.plans.inputs import stored_log
from wordtrail.session import materialize, scratch_path, run_concurrently
from wordtrail.sources import keyed
from wordtrail.sources.data_folder import read_table
from wordtrail.sources.keyed import SEED_VERSION, VERSION_COLUMN, KeyedTable
from wordtrail.sources.logs import FileLog
from wordtrail.sources.snapshots import Snapshots
from wordtrail.streaming import Run, shipping

STORES = {
    "sentence_results": (
        keyed.result_table,
        shipping.start_shipping_results,
        "result_log",
    ),
    "word_checks": (keyed.check_table, shipping.start_shipping_checks, "check_log"),
    "recommendations": (keyed.list_table, shipping.start_shipping_lists, "rec_log"),
}


def ship_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result log into a copy of the result table and return its current rows."""
    return _build_keyed_table(spark, data_dir, "sentence_results").read()


def ship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the check log into a copy of the check table and return its current rows."""
    return _build_keyed_table(spark, data_dir, "word_checks").read()


def ship_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream published lists into a table and explode their entries. Empty lists get index 0."""
    table = _build_keyed_table(spark, data_dir, "recommendations")
    entries_df = table.read(with_version=True).select("*", F.posexplode_outer("recs"))
    entry_index = F.coalesce(F.col("pos") + 1, F.lit(0)).alias("entry_index")
    return entries_df.select(
        "user_id", entry_index, "col.*", F.col(VERSION_COLUMN).alias("log_offset")
    )


def serve_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each polling request for a sentence's analysis."""
    requests_df = read_table(spark, data_dir, "panel_requests")
    return lookups.serve_results(
        requests_df, read_table(spark, data_dir, "sentence_results")
    )


def serve_learner_panel(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Load checks and lists, then build the side panel for ``user_id`` or all requesting users."""
    load_tasks = [
        partial(_build_keyed_table, spark, data_dir, s)
        for s in ("recommendations", "word_checks")
    ]
    lists_df, checks_df = (
        table.read() for table in run_concurrently(spark, load_tasks)
    )
    if user_id is not None:
        return lists.build_learner_panel(user_id, lists_df, checks_df)
    users_df = lists.get_requesting_users(read_table(spark, data_dir, "panel_requests"))
    return lists.build_learner_panel(users_df, lists_df, checks_df)


def expire_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three stores, expire superseded row versions, and return the remaining versions."""

    def expire_store(store: str) -> DataFrame:
        table = _build_keyed_table(spark, data_dir, store)
        (key,) = table.key
        version_counts_df = materialize(table.all_versions().groupBy(key).count())
        maintenance.expire_old_versions([table])
        offset = F.nullif(F.col(VERSION_COLUMN), F.lit(SEED_VERSION))
        remaining_df = table.all_versions().join(version_counts_df, key)
        return remaining_df.select(F.lit(store), key, offset, F.col("count") - 1)

    report_df = reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(expire_store, s) for s in STORES]),
    )
    return report_df.toDF("store", "record_key", "log_offset", "removed")


def republish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored results to a keyed JSON log and return its messages."""
    log = FileLog(spark, scratch_path(spark, "republished-results"))
    publishing.republish_results(read_table(spark, data_dir, "sentence_results"), log)
    messages_df = log.read().select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )
    return messages_df.withColumn(
        "field_count", F.size(F.json_object_keys("msg_value"))
    )


def compact_checks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the checks partitioned by day and return a summary of each partition."""
    target = Snapshots(spark, scratch_path(spark, "checks-by-day"))
    return maintenance.compact_checks_by_day(
        read_table(spark, data_dir, "word_checks"), target
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row count and a sample key for each of the three keyed stores."""
    lists_df = decode_log(
        read_table(spark, data_dir, "rec_log"), schemas.WORD_LIST, "user_id"
    )
    return audits.table_counts(
        {
            "word_checks": read_table(spark, data_dir, "word_checks").select("id"),
            "sentence_results": read_table(spark, data_dir, "sentence_results").select(
                "id"
            ),
            "recommendations": lists_df.filter(all_not_null("user_id"))
            .select("user_id")
            .distinct(),
        }
    )


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from the four logs and return their validation errors."""
    logs = {name: read_table(spark, data_dir, name) for name in audits.LOG_RULES}
    quarantine = Snapshots(spark, scratch_path(spark, "quarantine"))
    return maintenance.quarantine_invalid_messages(logs, quarantine).select(
        "log_name", "log_offset", "fault"
    )


def reconcile_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged check is missing from the check table or has different values."""
    log_df = read_table(spark, data_dir, "check_log")
    return audits.reconcile_checks(log_df, read_table(spark, data_dir, "word_checks"))


def audit_check_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored checks that are inconsistent with the sentence they reference."""
    checks_df = read_table(spark, data_dir, "word_checks")
    return audits.audit_check_links(
        checks_df, read_table(spark, data_dir, "sentence_results")
    )


def result_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report analysis latency and client timeouts per day."""
    return audits.result_timeouts(read_table(spark, data_dir, "result_log"))


def _build_keyed_table(spark: SparkSession, data_dir: str, store: str) -> KeyedTable:
    """Stream a store's log into a new keyed table, seeded with its rows in ``data_dir``, if any."""
    open_table, start_stream, log_name = STORES[store]
    work_dir = scratch_path(spark, "shipping")
    table = open_table(spark, f"{work_dir}/{store}")
    query = start_stream(
        stored_log(spark, data_dir, log_name), table, Run(f"{work_dir}/progress")
    )
    if store in schemas.TABLES:
        table.seed(read_table(spark, data_dir, store))
    query.awaitTermination()
    return table
