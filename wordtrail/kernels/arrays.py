"""Helpers for ragged NumPy arrays and Arrow list columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all values in the ranges ``[start, start + size)``, and each value's range index."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    offsets = starts - (np.cumsum(sizes) - sizes)
    return np.arange(len(range_ids)) + offsets[range_ids], range_ids


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a float64 matrix, one row per list."""
    values = np.asarray(pc.list_flatten(lists), dtype=np.float64)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return contiguous slices of items whose sizes sum to roughly ``target_size``."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return list(map(slice, bounds, bounds[1:]))


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int = 2**20) -> list[slice]:
    """Return slices of whole texts, roughly ``target_bytes`` each, to process a batch in chunks."""
    return slice_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), target_bytes)


def distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
