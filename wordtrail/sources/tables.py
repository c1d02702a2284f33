"""Append-only tables."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtrail.sources.folders import Batch, Folder

MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
KEYED_MARKER = "_keyed_table"
POSITIONS_METADATA_DIR = "_positions"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class AppendOnlyTable:
    """File-backed table with a fixed schema that supports batch reads, streaming and appends.

    ``files_per_batch`` limits how many files each micro-batch reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.files_per_batch = files_per_batch
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all rows. A missing path raises an error instead of returning an empty table."""
        return self._load(self.folder.path)

    def stream(self) -> DataFrame:
        """Stream all existing and future rows. Can be called before the writer has started."""
        if self.folder.exists(KEYED_MARKER):
            raise ValueError(
                f"{self.folder.path} is a keyed table, whose files repeat keys."
            )
        self.folder.create()
        path = self.folder.path
        if self.folder.is_file():
            # The file source accepts a directory or a glob, but not a plain file path.
            path = f"{path[:-1]}[{path[-1]}]"
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.load(
            path, self.file_format, self.schema, recursiveFileLookup=True, **options
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows atomically. Appending the same batch again is a no-op."""
        self._commit(df, batch or Batch.one_off())

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.load(
            path, self.file_format, self.schema, recursiveFileLookup=True
        )

    def _commit(self, df: DataFrame, batch: Batch) -> None:
        if not self.folder.exists(batch.name):
            writer = df.select(*self.schema.names).write.format(self.file_format)
            self.folder.commit(
                batch,
                writer.option("timestampFormat", MICROSECOND_TIMESTAMP_FORMAT).save,
            )

    def _append_in_order(
        self,
        df: DataFrame,
        batch: Batch | None,
        position_column: str,
        relative_position: Column | None = None,
    ) -> None:
        """Append rows, assigning positions above the stored maximum if ``position_column`` is absent.

        Assigned positions follow ``relative_position``. A metadata marker records that this batch
        holds the maximum, so the next append can avoid a full table scan. The marker is valid only
        while the table's set of batches is unchanged.
        """
        batch = batch or Batch.one_off()
        if position_column in df.columns or self.folder.exists(batch.name):
            return self._commit(df, batch)
        batch_names = self.folder.names()
        markers = Folder(
            self.spark, self.folder.child(self._note_on(batch_names))
        ).batches()
        batch_to_scan, start_position = markers[0] if markers else ("", 0)
        if batch_names:
            (max_position,) = (
                self._load(self.folder.child(batch_to_scan))
                .agg(F.max(position_column))
                .first()
            )
            start_position = (
                start_position
                if max_position is None
                else max(start_position, max_position + 1)
            )
        relative_position = (
            F.monotonically_increasing_id()
            if relative_position is None
            else relative_position
        )
        self._commit(
            df.withColumn(position_column, relative_position + start_position), batch
        )
        self.folder.create(
            f"{self._note_on([*batch_names, batch.name])}/{batch.name}-{start_position}"
        )

    @staticmethod
    def _note_on(batch_names: list[str]) -> str:
        return f"{POSITIONS_METADATA_DIR}/{sha256('/'.join(sorted(batch_names)).encode()).hexdigest()}"
