"""The raw feed of mixed sentence and check events received from clients."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtrail import schemas
from wordtrail.session import materialize
from wordtrail.sources.folders import Batch
from wordtrail.sources.tables import AppendOnlyTable


class Feed(AppendOnlyTable):
    """An event feed stored as JSON files or a Parquet archive, with one row per event.

    Each row holds the event's sequence number ``feed_seq``, its arrival time ``received_at`` and
    the ``payload`` exactly as the client sent it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "json",
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, path, schemas.FEED, file_format, files_per_batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append the ``payload`` column, adding sequence numbers and arrival times if missing."""
        if "received_at" not in df.columns:
            df = df.withColumn("received_at", F.current_timestamp())
        self._append_in_order(df, batch, "feed_seq")

    def load_lines(self, path: str) -> None:
        """Ingest text files containing one raw JSON event per line."""
        self.append(self.spark.read.text(path).toDF("payload"))


class LandingFeed(Feed):
    """A feed that also records each event's ``source_file`` and ``line_number``."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "json"
    ) -> None:
        super().__init__(spark, path, file_format)
        self.schema = schemas.LANDED_EVENT

    def land(self, lines_df: DataFrame, batch: Batch) -> None:
        """Append non-empty lines, ordered by file modification time, file name and line number.

        ``lines_df`` must come directly from a file scan and contain ``payload``, ``source_file``,
        ``modified_at`` and ``split_start``. Each task reads its split in order, so only one summary
        row per split is sorted, and large files stay distributed across tasks.
        """
        split_key = ["modified_at", "source_file", "split_start"]
        scanned_df = materialize(
            lines_df.withColumn("scan_id", F.monotonically_increasing_id())
        )
        split_stats_df = scanned_df.groupBy(*split_key).agg(
            F.min("scan_id").alias("base"), F.count("*").alias("n")
        )

        def scan_id_offset(*partition_cols: str) -> Column:
            running_total = F.sum("n").over(
                Window.partitionBy(*partition_cols).orderBy(*split_key)
            )
            return running_total - F.col("n") - F.col("base")

        offsets_df = split_stats_df.withColumns(
            {"in_batch": scan_id_offset(), "in_file": scan_id_offset("source_file") + 1}
        )
        events_df = scanned_df.filter(F.col("payload") != "").join(
            offsets_df, split_key
        )
        metadata_cols = {
            "line_number": F.expr("scan_id + in_file"),
            "received_at": F.current_timestamp(),
        }
        batch_position = F.expr("scan_id + in_batch")
        self._append_in_order(
            events_df.withColumns(metadata_cols), batch, "feed_seq", batch_position
        )
