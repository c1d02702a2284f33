"""Incremental counts that handle corrections: a redelivered click may change its user or word.

Each micro-batch retracts its clicks' previous contributions and adds the new ones, so only
changed counts are written. The click table is committed last, so a batch retried after a failure
computes the same deltas and skips the writes it has already committed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from wordtrail import schemas
from wordtrail.models.interactions import count_interactions
from wordtrail.operators.intake import extract_checks
from wordtrail.operators.learners import (
    TERM_KEY,
    TOP_TERMS,
    explode_check_terms,
    top_terms,
)
from wordtrail.operators.ranking import latest_per_key, collect_ranked_list
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.schemas import BIGINT, STRING
from wordtrail.sources.feed import Feed
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    KeyedTable,
    check_table,
)
from wordtrail.sources.logs import Log
from wordtrail.streaming.runner import Run, pinned


class InteractionCounts:
    """Distinct click counts per user and word, updated incrementally so training needs no recount."""

    CLICK = schemas.select_fields(schemas.CHECK, "id", "user_id", "lemma")
    COUNT = schemas.make_schema(user_id=STRING, lemma=STRING, checks=BIGINT)

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_columns = ["user_id", "lemma"]
        self.clicks = KeyedTable(
            spark, f"{path}/clicks", self.CLICK, ["id"], sought_by=["id"]
        )
        self.counts = KeyedTable(
            spark, f"{path}/counts", self.COUNT, key_columns, sought_by=key_columns
        )

    def seed(self, checks_df: DataFrame) -> None:
        """Bootstrap from an existing check table. Call this before the stream first runs."""
        self.counts.seed(count_interactions(checks_df))
        self.clicks.seed(checks_df)

    def start(self, check_log: Log, run: Run) -> StreamingQuery:
        """Start the streaming query that updates the counts."""
        messages_df = decode_log(check_log.stream(), self.CLICK).filter(
            all_not_null("id")
        )
        clicks_df = messages_df.select(
            *self.CLICK.names, F.col("log_offset").alias(VERSION_COLUMN)
        )
        return run.start(clicks_df, self._apply)

    def read(self) -> DataFrame:
        """Return the counts for user-word pairs with at least one click."""
        return self.counts.read()

    def _apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with pinned(latest_per_key(batch_df, ["id"], VERSION_COLUMN)) as clicks_df:
            click_deltas_df = _compute_click_deltas(self.clicks, clicks_df)
            with pinned(
                _aggregate_deltas(click_deltas_df, self.counts.key)
            ) as count_deltas_df:
                _apply_count_deltas(self.counts, count_deltas_df, batch)
            self.clicks.upsert(clicks_df, batch)


class LearnerStats:
    """Click pipeline that builds the check table and each user's top terms from the raw feed."""

    COUNT = schemas.make_schema(**schemas.string_fields(*TERM_KEY), checks=BIGINT)
    TOP = schemas.make_schema(
        user_id=STRING,
        kind=STRING,
        top=ArrayType(schemas.make_schema(term=STRING, checks=BIGINT)),
    )

    def __init__(self, spark: SparkSession, path: str, k: int = TOP_TERMS) -> None:
        self.checks = check_table(spark, f"{path}/word_checks", sought_by=["id"])
        self.counts = KeyedTable(
            spark, f"{path}/term_counts", self.COUNT, TERM_KEY, sought_by=["user_id"]
        )
        self.stats = KeyedTable(
            spark, f"{path}/learner_stats", self.TOP, ["user_id", "kind"]
        )
        self.k = k

    def start(self, feed: Feed, run: Run) -> StreamingQuery:
        """Start the streaming query that updates the check, count and stats tables."""
        checks_df = extract_checks(feed.stream()).filter(all_not_null("id"))
        return run.start(
            checks_df.withColumnRenamed("feed_seq", VERSION_COLUMN), self._apply
        )

    def read(self) -> DataFrame:
        """Return each user's top words and conjugations, one row per term."""
        terms_df = self.stats.read().select(
            "*", F.posexplode("top").alias("place", "entry")
        )
        return terms_df.select(
            "user_id", "kind", (F.col("place") + 1).alias("rank"), "entry.*"
        )

    def _apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with pinned(latest_per_key(batch_df, ["id"], VERSION_COLUMN)) as checks_df:
            clicks_df = checks_df.select(
                "id", "user_id", "lemma", "conjugation", VERSION_COLUMN
            )
            term_deltas_df = explode_check_terms(
                _compute_click_deltas(self.checks, clicks_df), "sign"
            )
            with pinned(
                _aggregate_deltas(term_deltas_df, self.counts.key)
            ) as count_deltas_df:
                _apply_count_deltas(self.counts, count_deltas_df, batch)
                self._rank_again(
                    count_deltas_df.select(*self.stats.key).distinct(), batch
                )
            self.checks.upsert(checks_df, batch)

    def _rank_again(self, affected_keys_df: DataFrame, batch: Batch) -> None:
        top_terms_df = top_terms(self.counts.lookup(affected_keys_df), self.k)
        ranked_lists_df = top_terms_df.groupBy(*self.stats.key).agg(
            collect_ranked_list("term", "checks").alias("top")
        )
        updates_df = affected_keys_df.join(ranked_lists_df, self.stats.key, "left")
        self.stats.upsert(
            updates_df.withColumn(DELETED_COLUMN, F.col("top").isNull()), batch
        )


def _compute_click_deltas(click_table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Return new or newer clicks with ``sign`` 1, and the stored versions they replace with -1."""

    def pack_as_struct(clicks_df: DataFrame, alias: str) -> DataFrame:
        return clicks_df.select("id", F.struct(*incoming_df.columns).alias(alias))

    return (
        pack_as_struct(incoming_df, "new")
        .join(
            pack_as_struct(click_table.lookup(incoming_df.select("id")), "old"),
            "id",
            "left",
        )
        .filter(
            ~all_not_null("old")
            | (F.col("new")[VERSION_COLUMN] > F.col("old")[VERSION_COLUMN])
        )
        .select(
            F.stack(F.lit(2), F.lit(1), "new", F.lit(-1), "old").alias("sign", "click")
        )
        .select("sign", "click.*")
    )


def _aggregate_deltas(deltas_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the net change in ``checks`` per key, omitting unchanged keys."""
    count_deltas_df = (
        deltas_df.filter(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(F.sum("sign").alias("checks"))
    )
    return count_deltas_df.filter(F.col("checks") != 0)


def _apply_count_deltas(
    count_table: KeyedTable, deltas_df: DataFrame, batch: Batch
) -> None:
    """Add signed deltas to a count table, deleting keys whose count drops to zero."""
    current_df = count_table.lookup(deltas_df.select(*count_table.key)).drop(
        VERSION_COLUMN
    )
    totals_df = (
        deltas_df.unionByName(current_df)
        .groupBy(*count_table.key)
        .agg(F.sum("checks").alias("checks"))
    )
    with pinned(totals_df):
        count_table.upsert(
            totals_df.withColumn(DELETED_COLUMN, F.col("checks") == 0), batch
        )
