"""Versioned snapshots of outputs that each run fully replaces: dashboards, exports and models."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtrail.sources.folders import Batch, PrunableFolder

SNAPSHOT_WRITER = "version"


class Snapshots:
    """Numbered snapshot versions under one path. Readers use the latest version.

    New versions are published atomically and do not affect queries that are still reading the
    previous one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = PrunableFolder(spark, path)

    def exist(self) -> bool:
        """Return whether the path contains snapshots, as opposed to a plain table or no data."""
        return any(
            re.fullmatch(rf"{SNAPSHOT_WRITER}-\d+", name)
            for name in self.folder.names()
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Write the next version with ``write_fn`` and return its path."""
        next_version = (
            max((version.number for version in self.folder.batches()), default=0) + 1
        )
        return self.folder.commit(Batch(SNAPSHOT_WRITER, next_version), write_fn)

    def publish_table(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the new snapshot."""
        path = self.publish(df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def latest(self) -> str:
        """Return the path of the latest version."""
        versions = self.folder.batches()
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been published under {self.folder.path}."
            )
        return self.folder.child(versions[-1].name)

    def superseded(self) -> list[str]:
        """Return the paths of older versions, for a retention job to delete."""
        return [
            self.folder.child(version.name) for version in self.folder.batches()[:-1]
        ]
