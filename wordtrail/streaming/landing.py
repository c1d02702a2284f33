"""Ingest raw JSON event files from clients into the landing feed that the intake job reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtrail.sources.feed import LandingFeed
from wordtrail.sources.folders import Batch
from wordtrail.streaming.runner import Run


def start_landing(
    source_path: str, feed: LandingFeed, run: Run, files_per_batch: int | None = None
) -> StreamingQuery:
    """Ingest each non-empty line of every file under ``source_path`` exactly once, unmodified.

    Lines are assigned increasing positions in order of file modification time. Nothing is parsed,
    so duplicate and malformed lines are passed on for the intake job to handle. Source files are
    never modified, and each must be complete when it appears.
    """
    feed.folder.create()
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = feed.spark.readStream.options(**options)
    lines_df = reader.text(source_path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        feed.land(batch_df, batch)
        run.show(batch_df)

    return run.start(lines_df, ingest_batch)
