"""Keyed append-only logs backed by Parquet files or Kafka topics.

Both backends expose messages as ``log_offset``, ``msg_key``, ``msg_value`` and ``logged_at``.
Offsets are unique, may have gaps, and increase monotonically for each key.

A message derived from a feed event also carries that event's ``feed_seq``, separately from its
value. Unlike offsets, these sequence numbers are comparable across logs.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.sources.folders import Batch
from wordtrail.sources.tables import AppendOnlyTable

KAFKA_PARTITION_BITS = 16


class Log(Protocol):
    """Interface that jobs use to read and write a log."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Publish rows with ``msg_key``, ``msg_value`` and an optional ``feed_seq``."""


class FileLog(AppendOnlyTable):
    """Parquet-backed log for one writer at a time. Each batch is committed exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> None:
        super().__init__(spark, path, schemas.MESSAGE, files_per_batch=files_per_batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Publish messages, preserving any existing ``log_offset`` values and thus their order."""
        messages_df = df.withColumns(
            {"logged_at": F.current_timestamp(), "feed_seq": _feed_seq_or_null(df)}
        )
        self._append_in_order(messages_df, batch, "log_offset")


class KafkaLog:
    """Log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once. Keyed tables deduplicate the messages that a retried batch resends.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        messages_per_batch: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.messages_per_batch = messages_per_batch
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self._subscribe(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream messages, skipping any that the retention policy has deleted."""
        reader = self.spark.readStream.option("failOnDataLoss", False)
        # A topic with few partitions would otherwise leave most cores idle.
        reader = reader.option(
            "minPartitions", self.spark.sparkContext.defaultParallelism
        )
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return self._subscribe(reader)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Publish messages. The broker assigns their offsets."""
        feed_seq = _feed_seq_or_null(df).cast("string").cast("binary")
        headers = F.array(
            F.struct(F.lit("feed_seq").alias("key"), feed_seq.alias("value"))
        )
        records_df = df.select(
            "msg_key", "msg_value", F.when(feed_seq.isNotNull(), headers)
        )
        records_df = records_df.toDF("key", "value", "headers")
        records_df.write.save(
            format="kafka", mode="append", topic=self.topic, **self.options
        )

    def _subscribe(self, reader) -> DataFrame:
        reader = reader.format("kafka").options(
            subscribe=self.topic, startingOffsets="earliest"
        )
        log_offset = F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")
        feed_seq = F.get(
            F.filter("headers", lambda header: header["key"] == "feed_seq"), 0
        )["value"]
        records_df = reader.option("includeHeaders", True).load(**self.options)
        return records_df.select(
            log_offset.alias("log_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("logged_at"),
            feed_seq.cast("string").try_cast("bigint").alias("feed_seq"),
        )


def open_log(spark: SparkSession, uri: str, batch_limit: int | None = None) -> Log:
    """Return a Kafka log for ``kafka://host:port/topic``, or a file log for any other path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaLog(
            spark, parsed_uri.netloc, parsed_uri.path.lstrip("/"), batch_limit
        )
    return FileLog(spark, uri, batch_limit)


def _feed_seq_or_null(df: DataFrame) -> Column:
    return F.col("feed_seq") if "feed_seq" in df.columns else F.lit(None).cast("bigint")
