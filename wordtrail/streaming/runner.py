"""Run streaming queries with exactly-once micro-batch writes."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordtrail.sources.folders import Batch, Folder

BatchHandler = Callable[[DataFrame, Batch], None]

# Without this, cached DataFrames keep every shuffle partition, so small batches write many files.
COALESCE_CACHED_PARTITIONS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    ``progress`` is the checkpoint directory. ``every`` is the trigger interval, such as
    ``"1 second"``: if set, the job runs until stopped; otherwise it stops once it has caught up.
    ``echo`` is the maximum number of output records to print per micro-batch.
    """

    progress: str
    every: str | None = None
    echo: int = 0

    def start(
        self, rows: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch, with a batch name that is stable across retries."""
        checkpoint = Folder(rows.sparkSession, self.progress)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The stream uses a cloned session, so this does not affect the caller's session.
            batch_df.sparkSession.conf.set(COALESCE_CACHED_PARTITIONS_CONF, True)
            # The query id is stored in the checkpoint, so a new checkpoint means a new writer.
            query_id = json.loads(checkpoint.read_text("metadata"))["id"]
            handler(batch_df, Batch(query_id, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint.path)

    def start_aggregate(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Run a streaming aggregation, passing each micro-batch's updated rows to ``handler``."""

        def process_batch(updates_df: DataFrame, batch: Batch) -> None:
            # Spark commits state only after every row is consumed, even on a retried batch.
            with pinned(updates_df):
                handler(updates_df, batch)
                self.show(updates_df)

        return self.start(aggregated_df, process_batch, "update")

    def show(self, rows: DataFrame) -> None:
        """Print up to ``echo`` rows, if enabled."""
        if self.echo:
            rows.show(self.echo, truncate=False)


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse in the block, which also gives the planner its actual size."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
