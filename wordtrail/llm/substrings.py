"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

Every window is hashed, and Spark shuffles equal hashes into the same bucket. Each block of texts
is deduplicated locally first, so even a passage in every document is sent to its bucket only once
per block. Duplicate windows, meaning all but the first occurrence, are merged into word spans.

Windows are identified by a 64-bit hash within a bucket chosen by a second hash. Bucket size stays
constant as the corpus grows, so the collision probability per window stays near one in 10**13.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.llm.columns import make_unique_column_name
from wordtrail.llm.kernels import windows
from wordtrail.llm.kernels.parcels import ShuffleRouter
from wordtrail.llm.shares import (
    PARCEL_SCHEMA,
    shuffle_to_destinations,
    compute_partition_count,
)
from wordtrail.llm.staging import left_join_on_keys

WINDOW = 20
BLOCK_BYTES = 8 * 2**20


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents repeating ``window`` or more consecutive words.

    A window is a duplicate if the same words occur in a document with a smaller id, or earlier in
    the same one. Spans are the maximal runs of words covered by duplicate windows, from ``start``
    (inclusive) to ``end`` (exclusive). Rows with a null id are ignored. Rows that share an id count
    as one document, so a repeated row is not flagged as a duplicate of itself.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select("doc_id", "text").dropna()
    num_buckets = compute_partition_count(texts, F.octet_length("text"), block_bytes)
    hash_router = ShuffleRouter(
        num_buckets, hash="int64", doc_id="int64", start="int64"
    )
    doc_router = ShuffleRouter(num_buckets, doc_id="int64", start="int64")
    route_windows = partial(
        windows.deal_windows,
        length=window,
        block_bytes=block_bytes,
        by_hash=hash_router,
    )

    def find_duplicates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return windows.find_duplicate_windows(
            key[0].as_py(), batches, hash_router, doc_router
        )

    def merge_spans(table: pa.Table) -> pa.Table:
        return windows.merge_duplicate_spans(
            doc_router.receive(table["parcel"]), window
        )

    # A block's output depends on all its texts, so a retried task must form the same blocks.
    hashed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        route_windows, PARCEL_SCHEMA
    )
    duplicates = shuffle_to_destinations(hashed, hash_router).applyInArrow(
        find_duplicates, PARCEL_SCHEMA
    )
    return shuffle_to_destinations(duplicates, doc_router).applyInArrow(
        merge_spans, "doc_id long, spans array<struct<start: long, end: long>>"
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``.

    Adds ``spans``, ``n_words`` and ``n_removed``, overwriting columns of the same name. Both counts
    refer to the original text. The remaining words keep their whitespace. Null text stays null,
    text with every word removed becomes empty, and a row with a null id keeps its full text. Spans
    found in any row are removed from all rows with the same id. Texts are searched in full
    regardless of length, and empty input returns no rows.
    """
    result_col = make_unique_column_name(docs, "cut")
    output_cols = {
        field: F.col(result_col)[field]
        for field in ("text", "spans", "n_words", "n_removed")
    }
    return (
        _with_spans_removed(docs, result_col, window, block_bytes)
        .withColumns(output_cols)
        .drop(result_col)
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove repeated spans from ``text`` and drop rows that had every word removed.

    Unlike :func:`remove_repeated_spans`, this returns only the input columns.
    """
    result_col = make_unique_column_name(docs, "cut")
    result = F.col(result_col)
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    # A plain filter would be pushed down below the span removal UDF, evaluating it twice.
    filtered_text = F.explode(F.when(should_keep, F.array(result["text"])))
    return (
        _with_spans_removed(docs, result_col, window, BLOCK_BYTES)
        .withColumn("text", filtered_text)
        .drop(result_col)
    )


def _with_spans_removed(
    docs: DataFrame, result_col: str, window: int, block_bytes: int
) -> DataFrame:
    spans = find_repeated_spans(docs, window, block_bytes).withColumnRenamed(
        "spans", result_col
    )
    remove_spans_udf = F.arrow_udf(
        windows.cut_spans, "text string, n_words long, n_removed long"
    )
    result = remove_spans_udf("text", result_col).withField(
        "spans", F.coalesce(result_col, F.array())
    )
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    return left_join_on_keys(
        docs, spans, "shuffle_hash", doc_id=F.col("doc_id")
    ).withColumn(result_col, result)
