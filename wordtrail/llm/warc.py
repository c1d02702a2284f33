"""Web archives as seekable Zstandard bundles, with an index for random access to records.

A bundle is a ``.warc.zst`` file that any Zstandard tool can decompress. Its records are grouped
into independent frames, listed in a trailing seek table. The index maps each record id to a bundle,
a frame and an offset in that frame.

The index also serves as the manifest of committed bundles. Every task attempt writes unique file
names, and Spark commits the index rows of only one attempt, so orphaned files from a lost executor
are never read.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wordtrail.llm.columns import null_to_empty
from wordtrail.llm.kernels import bundles
from wordtrail.llm.staging import left_join_on_keys, join_aggregate, stage
from wordtrail.sources.folders import Folder


class WebArchive:
    """A directory of bundles and their index, on a file system accessible to Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 2**20,
        bundle_bytes: int = 2**30,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id is the response, and the others are revisits of it. A null id sorts lowest. Rows
        with the same id and payload are all written, with the same record type and record id.

        Null html is an empty payload. A null or empty url becomes ``about:blank``, and spaces and
        control characters in urls are percent-encoded. Frames and bundles exceed their size limits
        to fit an oversized page. Other columns are ignored, and empty input gives an empty archive.
        """
        if self._folder.exists("index"):
            raise FileExistsError(f"{self._folder.path} holds an archive already.")
        html = null_to_empty("html").cast("binary").alias("html")
        pages = pages.select(F.col("page_id").cast("long"), "url", html)
        with_revisits = left_join_on_keys(
            pages, _find_revisits(pages, min_revisit_bytes), **_page_identity_columns()
        )
        self._folder.create("bundles")
        write_partition = partial(
            bundles.write_bundles,
            folder=self._folder.uri("bundles"),
            date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
        )
        entries = with_revisits.mapInArrow(
            write_partition, from_arrow_schema(bundles.INDEX_SCHEMA)
        )
        entries.write.parquet(self._folder.child("index"))

    def index(self) -> DataFrame:
        """Read the archive index.

        Columns: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
        """
        reader = self._spark.read.schema(from_arrow_schema(bundles.INDEX_SCHEMA))
        return reader.parquet(self._folder.child("index"))

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given :meth:`index` entries (default: all), verifying digests.

        ``response_id`` identifies the record that holds the payload: a response's own id, or the
        one that a revisit refers to. A revisit's ``payload`` is null.
        """
        entries = self.index() if entries is None else entries
        locations = entries.select("bundle", "frame", "offset", "length")
        read_partition = partial(
            bundles.read_records, folder=self._folder.uri("bundles")
        )
        sorted_locations = locations.sortWithinPartitions("bundle", "frame", "offset")
        return sorted_locations.mapInArrow(
            read_partition, from_arrow_schema(bundles.RECORD_SCHEMA)
        )


def resolve_revisits(records: DataFrame, **exprs: Column) -> DataFrame:
    """Add ``exprs`` evaluated on each record's response, or nulls if it is not in ``records``."""
    responses = records.where("record_type = 'response'").dropDuplicates(
        ["response_id"]
    )
    lookup_df = responses.select(
        "response_id", *(expr.alias(name) for name, expr in exprs.items())
    )
    return left_join_on_keys(records, lookup_df, response_id=F.col("response_id"))


def _page_identity_columns() -> dict[str, Column]:
    """Return the page id and payload SHA-256, as a record's SHA-1 is open to collision attacks."""
    return {"page_id": F.col("page_id"), "content": F.unhex(F.sha2("html", 256))}


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the page it revisits. Only digests are grouped, not payloads."""
    identity_cols = (
        expr.alias(name) for name, expr in _page_identity_columns().items()
    )
    digests = stage(
        pages.where(F.length("html") >= min_bytes).select(*identity_cols).distinct()
    )
    groups = digests.groupBy("content").agg(
        F.max("page_id").alias("revisits"), F.count("*").alias("pages")
    )
    duplicates = join_aggregate(
        digests, groups.where("pages > 1").drop("pages"), "content"
    )
    return duplicates.where(~F.col("page_id").eqNullSafe(F.col("revisits")))
