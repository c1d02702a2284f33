"""Substring deduplication kernels that process one block of texts or one hash bucket.

Windows are stored as a matrix with one column per window: hash, document ID and first word index.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import expand_ranges, slice_texts_by_bytes, to_list_array
from wordtrail.llm.kernels.parcels import ShuffleRouter
from wordtrail.llm.kernels.words import (
    MIX_2,
    find_words,
    hash_windows,
    hash_words,
    mix_bits,
    bytes_to_texts,
    iter_text_blocks,
)

COLUMNS = ("hash", "doc_id", "start")
# Sentinel hash for a window already identified as a duplicate within its own block.
KNOWN_DUPLICATE = 0
MERGE_THRESHOLD_WINDOWS = 2**21


def deal_windows(
    batches: Iterator[pa.RecordBatch],
    length: int,
    block_bytes: int,
    by_hash: ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    """Partition each block's windows into hash buckets, sending each hash only once per block."""
    return (
        _partition_block_by_hash(block, length, by_hash)
        for block in iter_text_blocks(batches, block_bytes)
    )


def find_duplicate_windows(
    bucket: int,
    batches: Iterator[pa.RecordBatch],
    by_hash: ShuffleRouter,
    by_document: ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    """Find the windows in a bucket that duplicate an earlier one and repartition them by document.

    Only the earliest window per hash is kept between payloads, regardless of how often it recurs.
    """
    earliest = np.empty((3, 0), np.int64)
    for windows in by_hash.receive_in_parts(batches, MERGE_THRESHOLD_WINDOWS):
        windows = np.hstack([earliest, np.stack([windows[name] for name in COLUMNS])])
        is_first, is_duplicate = _mark_first_and_duplicates(windows)
        is_known_duplicate = windows[0] == KNOWN_DUPLICATE
        earliest = windows.compress(is_first & ~is_known_duplicate, 1)
        _, doc_ids, starts = windows.compress(is_duplicate | is_known_duplicate, 1)
        destinations = mix_bits(doc_ids) % by_document.destinations
        yield by_document.send(
            bucket, {"to": destinations, "doc_id": doc_ids, "start": starts}
        )


def merge_duplicate_spans(duplicates: pa.Table, length: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    doc_ids, starts = (np.asarray(duplicates[name]) for name in ("doc_id", "start"))
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    is_gap = (np.diff(doc_ids) != 0) | (np.diff(starts) > length)
    is_start = np.append(True, is_gap)
    is_end = np.append(is_gap, True)
    spans = pa.StructArray.from_arrays(
        [starts[is_start], starts[is_end] + length], ["start", "end"]
    )
    unique_doc_ids, counts = np.unique(doc_ids[is_start], return_counts=True)
    return pa.table({"doc_id": unique_doc_ids, "spans": to_list_array(spans, counts)})


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each text and return it with its original and removed word counts."""
    return pa.concat_arrays(
        [
            _remove_batch_spans(texts[rows], spans[rows])
            for rows in slice_texts_by_bytes(texts)
        ]
    )


def _partition_block_by_hash(
    block: list[pa.RecordBatch], length: int, by_hash: ShuffleRouter
) -> pa.RecordBatch:
    n_buckets = by_hash.destinations
    # Preallocate one window per two bytes of text. Unwritten pages use no physical memory.
    windows = np.empty((4, sum(batch["text"].nbytes for batch in block) // 2), np.int64)
    n_windows = 0
    for batch in block:
        batch_windows = _hash_batch(batch, length, n_buckets)
        windows[:, n_windows : n_windows + batch_windows.shape[1]] = batch_windows
        n_windows += batch_windows.shape[1]
    windows = windows[:, :n_windows]
    is_first, is_duplicate = _mark_first_and_duplicates(windows[:3])
    windows[0, is_duplicate], windows[3, is_duplicate] = (
        KNOWN_DUPLICATE,
        mix_bits(windows[1, is_duplicate]) % n_buckets,
    )
    if not (is_first | is_duplicate).all():
        windows = windows.compress(is_first | is_duplicate, 1)
    sender_id = int(mix_bits(np.asarray(block[0]["doc_id"]))[0])
    return by_hash.send(sender_id, dict(zip((*COLUMNS, "to"), windows)))


def _hash_batch(docs: pa.RecordBatch, length: int, n_buckets: int) -> np.ndarray:
    """Return a batch's window matrix, with buckets derived from a second hash as a fourth row."""
    words = find_words(docs["text"])
    starts, doc_idx = expand_ranges(0, np.maximum(words.counts - length + 1, 0))
    word_hashes = hash_words(words)
    word_offsets = words.firsts[doc_idx] + starts
    window_hashes = np.maximum(
        hash_windows(word_hashes, word_offsets, length), KNOWN_DUPLICATE + 1
    )
    buckets = hash_windows(word_hashes, word_offsets, length, MIX_2) % n_buckets
    doc_ids = np.asarray(docs["doc_id"])[doc_idx]
    return np.stack(
        [window_hashes.view(np.int64), doc_ids, starts, buckets.view(np.int64)]
    )


def _mark_first_and_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one earliest window per hash and for its duplicates at later positions."""
    hashes, n_windows = windows[0], windows.shape[1]
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_first = np.ones(n_windows, bool)
    is_duplicate = np.zeros(n_windows, bool)
    is_first[order[adjacent_matches]] = is_first[order[adjacent_matches + 1]] = False

    shared_idx = np.flatnonzero(~is_first)
    shared_idx = shared_idx[np.lexsort(windows[::-1, shared_idx])]
    _, group_starts, group_idx = np.unique(
        hashes[shared_idx], return_index=True, return_inverse=True
    )
    is_first[shared_idx[group_starts]] = True
    is_duplicate[shared_idx] = (
        windows[:, shared_idx] != windows[:, shared_idx[group_starts][group_idx]]
    ).any(axis=0)
    return is_first, is_duplicate


def _remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = find_words(texts)
    flat_spans = pc.list_flatten(spans)
    doc_idx = np.repeat(
        np.arange(len(texts)), np.asarray(pc.list_value_length(spans).fill_null(0))
    )
    start = np.asarray(flat_spans.field("start"))
    end = np.minimum(np.asarray(flat_spans.field("end")), words.counts[doc_idx])
    doc_idx, start, end = doc_idx[start < end], start[start < end], end[start < end]

    # Remove each span with its trailing whitespace, plus its leading whitespace at the end of a text.
    first_word = words.firsts[doc_idx] + start
    next_word = words.firsts[doc_idx] + end
    at_end = end == words.counts[doc_idx]
    previous_end = np.where(
        start > 0, words.ends[first_word - 1], words.bounds[doc_idx]
    )
    byte_starts = np.where(at_end, previous_end, words.starts[first_word])
    byte_ends = np.where(
        at_end, words.bounds[doc_idx + 1], words.starts.take(next_word, mode="clip")
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(texts)).astype(np.int64)

    offsets = words.bounds - np.append(
        0, np.cumsum(sum_per_text(byte_ends - byte_starts))
    )
    cleaned_texts = pc.if_else(
        texts.is_valid(), bytes_to_texts(words.data[keep_mask], offsets), None
    )
    columns = [cleaned_texts, words.counts, sum_per_text(end - start)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
