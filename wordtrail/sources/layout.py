"""Parquet layout that keeps the cost of key lookups roughly independent of table size.

Rows are hash-partitioned into enough buckets to keep each one small, so a key lookup reads one
bucket. Buckets are sorted and use small pages, so a lookup of a few keys reads one page per key.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtrail.sources.folders import Folder

BUCKET_COLUMN = "key_bucket"
BUCKETS_METADATA_FILE = "_buckets"
BUCKET_ROWS = 500_000
PAGE_ROW_LIMIT = 512
MAX_SOUGHT_KEYS = 300
# Parquet evaluates longer IN lists only as a min/max range check.
MAX_IN_FILTER_VALUES = 10


class LookupLayout:
    """Layout sorted by ``key`` and bucketed by ``hash_columns``, the usual lookup columns."""

    def __init__(self, key: Sequence[str], hash_columns: Sequence[str]) -> None:
        self.key, self.hashed = key, hash_columns

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet and record the bucket count. Evaluates ``df`` more than once."""
        num_buckets = 1 << (df.count() // BUCKET_ROWS).bit_length()
        sort_columns = BUCKET_COLUMN, *self.key
        partitioned_df = df.withColumn(
            BUCKET_COLUMN, self._bucket(num_buckets)
        ).repartitionByRange(*sort_columns)
        writer = partitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            BUCKET_COLUMN
        )
        writer.option("parquet.page.row.count.limit", PAGE_ROW_LIMIT).parquet(path)
        Folder(df.sparkSession, path).write_text(
            BUCKETS_METADATA_FILE, str(num_buckets)
        )

    def buckets_with(
        self, keys_df: DataFrame, table: Folder, parts: list[str]
    ) -> list[str]:
        """Prune the table's ``parts`` to the directories that may contain any of the keys."""
        metadata_paths = {part: f"{part}/{BUCKETS_METADATA_FILE}" for part in parts}
        bucket_counts = {
            p: int(table.read_text(path))
            for p, path in metadata_paths.items()
            if table.exists(path)
        }
        max_buckets = max(bucket_counts.values(), default=1)
        if max_buckets == 1 or not set(self.hashed) <= set(keys_df.columns):
            return parts
        # Bucket counts are powers of two, so a key's bucket at the largest count determines the rest.
        bucket_ids = [
            bucket
            for (bucket,) in keys_df.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]
        bucket_dirs = {
            f"{part}/{BUCKET_COLUMN}={bucket % bucket_counts[part]}"
            for part in bucket_counts
            for bucket in bucket_ids
        }
        return [
            *(part for part in parts if part not in bucket_counts),
            *filter(table.exists, bucket_dirs),
        ]

    def pages_with(self, keys_df: DataFrame) -> Column:
        """Build a page-skipping predicate on the longest key prefix with few enough distinct values."""
        prefix_columns = list(takewhile(keys_df.columns.__contains__, self.key))
        while prefix_columns:
            distinct_keys = (
                keys_df.select(*prefix_columns)
                .dropna()
                .distinct()
                .limit(MAX_SOUGHT_KEYS + 1)
                .toArrow()
            )
            if len(distinct_keys) <= MAX_SOUGHT_KEYS:
                values = (
                    sorted(column.unique().to_pylist()) for column in distinct_keys
                )
                return reduce(
                    and_,
                    map(_build_membership_filter, map(F.col, prefix_columns), values),
                )
            prefix_columns.pop()
        return F.lit(True)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.hashed), num_buckets)


def _build_membership_filter(column: Column, values: list) -> Column:
    """Build a binary-search predicate over sorted values that Parquet can check against page ranges."""
    if len(values) <= MAX_IN_FILTER_VALUES:
        return column.isin(values)
    lower = values[: len(values) // 2]
    upper = values[len(values) // 2 :]
    in_lower = (column < F.lit(upper[0])) & _build_membership_filter(column, lower)
    return in_lower | (column >= F.lit(upper[0])) & _build_membership_filter(
        column, upper
    )
