"""Monotonically increasing streaming counts: the time series, popular words and hot words.

Spark's state store handles deduplication and aggregation with one small row per key, so the cost
of a micro-batch depends only on its size. Use RocksDB in production, as the state never expires.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from wordtrail import schemas
from wordtrail.functions.times import (
    Period,
    get_bucket_index,
    get_bucket_start,
    timestamp_from_millis,
    utc_day,
)
from wordtrail.kernels.arrays import distinct_per_batch
from wordtrail.operators.lists import LIST_LENGTH
from wordtrail.operators.ranking import top_k, top_k_per_group
from wordtrail.operators.records import decode_log, all_not_null
from wordtrail.schemas import BIGINT, INT, STRING, TIMESTAMP
from wordtrail.sources.folders import Batch
from wordtrail.sources.keyed import KeyedTable
from wordtrail.sources.logs import Log
from wordtrail.streaming.runner import Run


def first_sightings(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming deduplication shuffles every copy of a row to one task, with no partial aggregation.
    Deduplicating each Arrow batch first prevents a very active user from becoming a hot key.
    """
    return rows.mapInArrow(distinct_per_batch, rows.schema).dropDuplicates()


def stream_distinct_clicks(check_log: Log) -> DataFrame:
    """Stream ``id``, ``lemma`` and ``ts`` from a check log, dropping redelivered events."""
    return (
        decode_log(check_log.stream(), schemas.CHECK_EVENT, "id", "lemma", "ts")
        .filter(all_not_null("id"))
        .select("id", "lemma", timestamp_from_millis(F.col("ts")).alias("ts"))
        .dropDuplicates()
    )


class CheckSeries:
    """Distinct click and user counts per time bucket. Late clicks are bucketed by event time."""

    SCHEMA = schemas.make_schema(bucket_start=TIMESTAMP, checks=BIGINT, users=BIGINT)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width: timedelta,
        period: Period | None = None,
    ) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, ["bucket_start"])
        self.width = width
        self.period = period

    def start(self, check_log: Log, run: Run) -> StreamingQuery:
        """Start the streaming query that upserts per-bucket counts into the table."""
        ts, field = F.col("ts"), F.col("field")
        totals = (
            decode_log(check_log.stream(), schemas.CHECK_EVENT, "id", "user_id", "ts")
            .withColumn("ts", timestamp_from_millis(ts))
            .filter(
                all_not_null("id")
                & (self.period.contains(ts) if self.period else all_not_null("ts"))
            )
            .withColumn(
                "bucket_start",
                get_bucket_start(get_bucket_index(ts, self.width), self.width),
            )
            .unpivot("bucket_start", ["id", "user_id"], "field", "value")
            .filter(all_not_null("value"))
            .transform(first_sightings)
            .groupBy("bucket_start")
            .agg(
                F.count_if(field == "id").alias("checks"),
                F.count_if(field == "user_id").alias("users"),
            )
        )
        return run.start_aggregate(totals, self.table.upsert)

    def read(self) -> DataFrame:
        """Return the counts for all non-empty buckets."""
        return self.table.read()


class PopularWords:
    """The cold-start list: the top ``k`` words by all-time distinct clicks.

    Scores never decrease, so only the previous top ``k`` and the updated words need re-ranking.
    """

    SCHEMA = schemas.make_schema(rank=INT, lemma=STRING, score=BIGINT)

    def __init__(self, spark: SparkSession, path: str, k: int = LIST_LENGTH) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, ["rank"])
        self.k = k

    def start(self, check_log: Log, run: Run) -> StreamingQuery:
        """Start the streaming query that upserts the top ``k`` words into the table."""
        scores = (
            decode_log(check_log.stream(), schemas.CHECK_EVENT, "id", "lemma")
            .filter(all_not_null("id", "lemma"))
            .select("id", "lemma")
            .dropDuplicates()
            .groupBy("lemma")
            .agg(F.count("*").alias("score"))
        )
        return run.start_aggregate(scores, self._merge)

    def read(self) -> DataFrame:
        """Return the current top ``k`` words with their ranks and scores."""
        return self.table.read()

    def _merge(self, updates: DataFrame, batch: Batch) -> None:
        order = [F.desc("score"), "lemma"]
        candidates = (
            updates.orderBy(*order).limit(self.k).unionByName(self.read().drop("rank"))
        )
        latest_scores = candidates.groupBy("lemma").agg(F.max("score").alias("score"))
        self.table.upsert(top_k(latest_scores, order, self.k), batch)


class HotWords:
    """The most-checked words per sliding window of ``days`` days, starting at each UTC midnight.

    As with :class:`PopularWords`, only a window's previous top ``k`` and updated words are re-ranked.
    """

    SCHEMA = schemas.make_schema(
        window_start=DateType(), rank=INT, lemma=STRING, checks=BIGINT
    )

    def __init__(
        self, spark: SparkSession, path: str, days: int = 7, k: int = 5
    ) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, ["window_start", "rank"])
        self.days = days
        self.k = k

    def start(self, checks: DataFrame, run: Run) -> StreamingQuery:
        """Start updating the table from a check stream, such as :func:`stream_distinct_clicks`."""
        day = utc_day(F.col("ts"))
        window_starts = F.sequence(F.date_sub(day, self.days - 1), day)
        counts = (
            checks.filter(all_not_null("lemma", "ts"))
            .select(F.explode(window_starts).alias("window_start"), "lemma")
            .groupBy("window_start", "lemma")
            .agg(F.count("*").alias("checks"))
        )
        return run.start_aggregate(counts, self._merge)

    def read(self) -> DataFrame:
        """Return the top ``k`` words for each non-empty window."""
        return self.table.read()

    def _merge(self, updates: DataFrame, batch: Batch) -> None:
        def top_k_per_window(counts: DataFrame) -> DataFrame:
            return top_k_per_group(
                counts, ["window_start"], [F.desc("checks"), "lemma"], self.k
            )

        batch_top_k = top_k_per_window(updates).drop("rank")
        stored_top_k = self.table.lookup(batch_top_k.select("window_start")).select(
            *updates.columns
        )
        candidates = batch_top_k.unionByName(stored_top_k).groupBy(
            "window_start", "lemma"
        )
        self.table.upsert(
            top_k_per_window(candidates.agg(F.max("checks").alias("checks"))), batch
        )
