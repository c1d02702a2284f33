"""Vector normalization and similarity joins between blocks of vectors sorted in grid order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import expand_ranges, to_list_array, to_matrix
from wordtrail.llm.kernels.forest import union_components

VECTORS_PER_LEAF = 512


def normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad them to ``width`` columns."""
    sizes = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(vectors.flatten(), np.float64)
    offsets = np.cumsum(sizes) - sizes
    column, row = expand_ranges(0, sizes)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1][row]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[row]
    matrix = np.zeros((len(sizes), width))
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def sum_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a task's unit vectors, each with a 1 appended; one row per cell."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [normalize_vectors(batch["embedding"], width), np.ones(len(batch))]
        )
        moments += augmented.T @ augmented
    if moments.any():
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )


def project(vectors: pa.ListArray, axes: np.ndarray) -> pa.ListArray:
    """Project the normalized vectors onto orthonormal axes, which never increases distances."""
    coordinates = normalize_vectors(vectors, len(axes)) @ axes
    return to_list_array(
        pa.array(coordinates.ravel()), np.full(len(vectors), axes.shape[1])
    )


def join_blocks(blocks: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Join one or two blocks by similarity, returning each match's link count and local ``root``.

    Pairs are never emitted, so even a block of near-duplicates yields only one row per point.
    """
    points = blocks["points"].combine_chunks().flatten()
    nodes = np.asarray(points.field("node"))
    copies = np.asarray(points.field("copies"))
    vectors = normalize_vectors(points.field("embedding"), blocks["length"][0].as_py())
    first_block = slice(0, len(blocks["points"][0]))
    last_block = slice(len(points) - len(blocks["points"][-1]), len(points))

    link_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    coordinates = to_matrix(points.field("coordinates"))
    for left, right in _find_candidate_leaf_pairs(
        coordinates, first_block, last_block, epsilon
    ):
        is_match = vectors[left] @ vectors[right].T >= threshold
        is_match = np.triu(is_match, 1) if left == right else is_match
        src, dst = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        src, dst = src + left.start, dst + right.start
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union_components(roots, src, dst)
    matched = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[matched],
            "n_links": link_counts[matched],
            "root": nodes[roots[matched]],
        }
    )


def _find_candidate_leaf_pairs(
    coordinates: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two intervals into leaf pairs, pruning bounding boxes more than ``epsilon`` apart."""
    left_coords = coordinates[left]
    right_coords = coordinates[right]
    gaps = np.maximum(
        left_coords.min(axis=0) - right_coords.max(axis=0),
        right_coords.min(axis=0) - left_coords.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    if max(len(left_coords), len(right_coords)) <= VECTORS_PER_LEAF:
        yield left, right
        return
    for left_part in _bisect_interval(left):
        for right_part in _bisect_interval(right):
            if left_part.start <= right_part.start:
                yield from _find_candidate_leaf_pairs(
                    coordinates, left_part, right_part, epsilon
                )


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= VECTORS_PER_LEAF:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
