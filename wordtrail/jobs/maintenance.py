"""Storage maintenance jobs. None of them changes the data visible to a table's readers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.operators import analysis, audits
from wordtrail.operators.records import all_not_null
from wordtrail.operators.tokenizers import Tokenizer
from wordtrail.sources.data_folder import DAY, day_partition
from wordtrail.sources.keyed import KeyedTable
from wordtrail.sources.snapshots import Snapshots


def compact_checks_by_day(checks: DataFrame, target: Snapshots) -> DataFrame:
    """Write checks partitioned by UTC day, and return per-partition stats of the written data."""
    # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
    rebalanced = checks.withColumn(DAY, day_partition(F.col("ts"))).hint(
        "rebalance", DAY
    )
    return (
        target.publish_table(rebalanced, partition_by=[DAY])
        .groupBy(DAY)
        .agg(
            F.count("*").alias("checks"),
            F.count_distinct("user_id").alias("users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def quarantine_invalid_messages(
    logs: Mapping[str, DataFrame], target: Snapshots
) -> DataFrame:
    """Quarantine raw invalid messages with their failure reason, and return the written rows."""
    return target.publish_table(audits.validate_logs(logs))


def reanalyze_results(
    results: DataFrame, tokenizer: Tokenizer, target: Snapshots
) -> DataFrame:
    """Re-tokenize and write the result table, and report the sentences whose words changed."""
    published = target.publish_table(analysis.reanalyze(results, tokenizer))
    return published.filter(all_not_null("first_difference")).select(
        "id", "old_count", F.col("token_count").alias("new_count"), "first_difference"
    )


def backfill_checks(
    checks: DataFrame, results: DataFrame, tokenizer: Tokenizer, target: Snapshots
) -> DataFrame:
    """Write the check table with recomputed word features, and return each check's status.

    This lets statistics and training aggregate clicks from before and after a dictionary change.
    """
    published = target.publish_table(
        analysis.correct_checks(checks, results, tokenizer)
    )
    return published.select("id", "state", "old_lemma", *analysis.COPIED_FEATURES)


def expire_old_versions(
    tables: Sequence[KeyedTable], models: Sequence[Snapshots] = ()
) -> list[str]:
    """Delete superseded table and model versions, and return the paths left for external cleanup.

    Each table is compacted into one subdirectory before anything is deleted, so an interruption
    never loses data. Only subdirectories written by this run are deleted. Those from earlier runs
    are no longer read either, and are returned for removal with the storage system's own tools.
    """
    for table in tables:
        if not table.is_compact():
            table.compact()
    stores = [*tables, *models]
    for store in stores:
        store.folder.discard(store.superseded())
    return [path for store in stores for path in store.superseded()]
