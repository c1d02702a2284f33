"""Current-state tables on plain Parquet: one row per key, kept up to date by upserts."""

import json
import time
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial
from itertools import accumulate
from operator import ge, gt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from wordtrail import schemas
from wordtrail.operators.ranking import latest_per_key
from wordtrail.operators.records import all_not_null
from wordtrail.sources.folders import Batch, Folder, PrunableFolder
from wordtrail.sources.layout import LookupLayout
from wordtrail.sources.tables import KEYED_MARKER, create_empty_df

VERSION_COLUMN = "row_version"
DELETED_COLUMN = "row_deleted"

SEED_BATCH = Batch("seed", 0)
SEED_VERSION = -(2**63)
COMPACTION_WRITER = "compacted"
COMPACTION_METADATA_FILE = "_compaction.json"
EXPIRE_MINUTES_CONF = "spark.wordtrail.expireMinutes"


class KeyedTable:
    """A merge-on-read table in which each key's current row is the one with the highest version.

    An upsert writes only its input rows, to a new subdirectory (a *part*), and readers deduplicate
    by key. Batch order therefore does not matter, and several streams can share a table. Small
    parts are compacted when the number of active parts would exceed ``max_parts``. If the session
    sets ``spark.wordtrail.expireMinutes``, superseded parts written by this process are deleted
    after that retention period.

    ``sought_by`` names the key columns used for lookups. If set, the table is laid out so that
    lookups scan only the portion containing the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_parts: int = 24,
        sought_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.max_parts = max_parts
        self._layout = LookupLayout(self.key, sought_by) if sought_by else None
        self.folder = PrunableFolder(spark, path)
        self._merged: deque[tuple[float, list[str]]] = deque()
        self._stored_schema = StructType(
            [
                *schema,
                StructField(VERSION_COLUMN, schemas.BIGINT),
                StructField(DELETED_COLUMN, BooleanType()),
            ]
        )

    def exists(self) -> bool:
        """Return whether the path holds a keyed table, as opposed to plain Parquet or nothing."""
        return self.folder.exists(KEYED_MARKER)

    def read(self, with_version: bool = False) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        current_df = (
            self._winners(self._parts())
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )
        return current_df if with_version else current_df.drop(VERSION_COLUMN)

    def lookup(self, keys_df: DataFrame, before: Batch | None = None) -> DataFrame:
        """Return current rows, with versions, matching ``keys_df`` on the first or all key columns.

        If ``before`` is the table's latest batch, it is excluded. A writer retrying that batch
        after a failure then sees the same rows as on its first attempt.
        """
        parts = [part for part in self._parts() if not before or part != before.name]
        if self._layout and parts:
            keys_df = keys_df.to(schemas.select_fields(self.schema, *keys_df.columns))
            stored_df = self._scan(
                self._layout.buckets_with(keys_df, self.folder, parts)
            )
            stored_df = stored_df.filter(self._layout.pages_with(keys_df))
        else:
            stored_df = self._scan(parts)
        # Spark splits a skewed partition only if both sides are shuffled for the join itself.
        distinct_keys_df = keys_df.distinct().hint("rebalance")
        matched_df = stored_df.join(
            distinct_keys_df, keys_df.columns, "left_semi"
        ).select(*stored_df.columns)
        return (
            latest_per_key(matched_df, self.key, VERSION_COLUMN)
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def all_versions(self) -> DataFrame:
        """Return every stored row version, including those in superseded parts."""
        return self._scan(self.folder.names())

    def seed(self, df: DataFrame) -> None:
        """Load initial rows, one per key, that any upsert overrides. Later calls are no-ops."""
        self.upsert(
            df.filter(all_not_null(*self.key)).withColumn(
                VERSION_COLUMN, F.lit(SEED_VERSION)
            ),
            SEED_BATCH,
        )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Insert or replace whole rows. Upserting the same batch again is a no-op.

        Rows may include a ``row_version``, such as their log offset; otherwise they supersede rows
        from earlier unversioned batches. A row with ``row_deleted`` set to true is a tombstone for
        its key. Rows with a null key never become current.
        """
        batch = batch or Batch.one_off()
        self._create()
        parts, last_batch_by_writer = self._state()
        if batch.number <= last_batch_by_writer.get(batch.writer, -1):
            return
        if VERSION_COLUMN not in df.columns:
            batch_count = sum(number + 1 for number in last_batch_by_writer.values())
            df = df.withColumn(VERSION_COLUMN, F.lit(batch_count))
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        typed_df = df.select(*self._stored_schema.names).to(self._stored_schema)
        if len(parts) >= self.max_parts:
            # A concurrent writer may commit this compaction first, which is safe to ignore.
            with suppress(FileExistsError):
                self.compact(everything=False)
        self.folder.commit(batch, partial(self._write, typed_df))
        self._discard_merged()

    def compact(self, everything: bool = True) -> None:
        """Merge parts into one, keeping the latest row per key and sorting each file by key.

        If ``everything`` is false, a part larger than all smaller parts combined is skipped, so
        each row is rewritten only a logarithmic number of times.
        """
        parts, last_batch_by_writer = self._state()
        parts_to_merge = parts if everything else self._small(parts)
        batch = Batch(
            COMPACTION_WRITER, last_batch_by_writer.get(COMPACTION_WRITER, -1) + 1
        )
        metadata = {
            "reached": last_batch_by_writer,
            "kept": [part for part in parts if part not in parts_to_merge],
        }

        def write_compacted(path: str) -> None:
            self._write(
                self._winners(parts_to_merge).sortWithinPartitions(*self.key), path
            )
            Folder(self.spark, path).write_text(
                COMPACTION_METADATA_FILE, json.dumps(metadata)
            )

        self.folder.commit(batch, write_compacted)
        self._merged.append((time.monotonic(), parts_to_merge))

    def is_compact(self) -> bool:
        """Return whether the active parts are known to contain no superseded rows."""
        parts = self._parts()
        return len(parts) <= 1 and all(map(_has_unique_keys, parts))

    def superseded(self) -> list[str]:
        """Return the paths replaced by compaction, for a retention job to delete."""
        batches = self.folder.batches()
        parts = self._parts()
        return [
            self.folder.child(batch.name)
            for batch in batches
            if batch.name not in parts
        ]

    def _create(self) -> None:
        # List before checking the marker: a concurrent writer creates it before adding data.
        if self.folder.names() and not self.exists():
            raise ValueError(
                f"{self.folder.path} holds other data; seed a new table from it."
            )
        self.folder.create(KEYED_MARKER)

    def _write(self, df: DataFrame, path: str) -> None:
        if self._layout:
            self._layout.write(df, path)
        else:
            df.write.parquet(path)

    def _discard_merged(self) -> None:
        """Delete superseded parts after a retention period that lets in-flight queries finish."""
        retention_minutes = self.spark.conf.get(EXPIRE_MINUTES_CONF, None)
        if retention_minutes is None:
            self._merged.clear()
        while self._merged and time.monotonic() >= self._merged[0][0] + 60 * float(
            retention_minutes
        ):
            self.folder.discard(map(self.folder.child, self._merged.popleft()[1]))

    def _state(self) -> tuple[list[str], dict[str, int]]:
        """Return the active parts and each writer's last committed batch number."""
        batches = self.folder.batches()
        compactions = [batch for batch in batches if batch.writer == COMPACTION_WRITER]
        metadata = {"reached": {}, "kept": []}
        if compactions:
            metadata = json.loads(
                self.folder.read_text(
                    f"{compactions[-1].name}/{COMPACTION_METADATA_FILE}"
                )
            )
        new_batches = [
            b for b in batches if b.number > metadata["reached"].get(b.writer, -1)
        ]
        return metadata["kept"] + [batch.name for batch in new_batches], metadata[
            "reached"
        ] | dict(new_batches)

    def _parts(self) -> list[str]:
        return self._state()[0]

    def _small(self, parts: list[str]) -> list[str]:
        sizes = {part: self.folder.size(part) for part in parts}
        sorted_parts = sorted(parts, key=sizes.get)
        cumulative_sizes = list(accumulate(sizes[part] for part in sorted_parts))
        while (
            len(sorted_parts) > 2
            and sizes[sorted_parts[-1]] > cumulative_sizes[len(sorted_parts) - 2]
        ):
            sorted_parts.pop()
        return sorted_parts

    def _scan(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(*map(self.folder.child, parts), recursiveFileLookup=True)

    def _winners(self, parts: list[str]) -> DataFrame:
        """Return the row with the highest version for each key in the given parts.

        The largest deduplicated part (the base) is only anti-joined with the other parts (the
        delta). While the delta has few keys, the base is not shuffled and filters on any column
        are pushed down to its scan.
        """
        deduplicated_parts = [part for part in parts if _has_unique_keys(part)]
        if not deduplicated_parts:
            return latest_per_key(self._scan(parts), self.key, VERSION_COLUMN)
        base_part = max(deduplicated_parts, key=self.folder.size)
        base_df = self._scan([base_part])
        delta_df = self._scan([p for p in parts if p != base_part])
        updates_df = latest_per_key(delta_df, self.key, VERSION_COLUMN)
        if base_part != SEED_BATCH.name:
            min_delta_version = delta_df.agg(F.min(VERSION_COLUMN)).scalar()
            updates_df = self._unbeaten(
                updates_df,
                base_df.filter(F.col(VERSION_COLUMN) > min_delta_version),
                gt,
            )
        return self._unbeaten(base_df, delta_df, ge).union(updates_df)

    def _unbeaten(
        self, df: DataFrame, other_df: DataFrame, supersedes: Callable
    ) -> DataFrame:
        """Drop rows of ``df`` whose key has a version in ``other_df`` that ``supersedes`` theirs."""
        max_versions_df = (
            other_df.groupBy(*self.key)
            .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
            .alias("rival")
        )
        key_conditions = (
            F.col(f"rival.{name}") == F.col(f"own.{name}") for name in self.key
        )
        is_superseded = supersedes(
            F.col(f"rival.{VERSION_COLUMN}"), F.col(f"own.{VERSION_COLUMN}")
        )
        return df.alias("own").join(
            max_versions_df, [*key_conditions, is_superseded], "left_anti"
        )


def result_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of analysed and rejected sentences, keyed by sentence id."""
    return KeyedTable(spark, path, schemas.RESULT, ["id"])


def check_table(
    spark: SparkSession, path: str, sought_by: Sequence[str] = ()
) -> KeyedTable:
    """Return the table of typed checks, keyed by click id."""
    return KeyedTable(spark, path, schemas.CHECK, ["id"], sought_by=sought_by)


def list_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current recommendation lists, keyed by user id."""
    return KeyedTable(spark, path, schemas.WORD_LIST, ["user_id"])


def _has_unique_keys(part: str) -> bool:
    return Batch.parse(part).writer in (SEED_BATCH.writer, COMPACTION_WRITER)
