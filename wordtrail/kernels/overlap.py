"""Set overlap kernels that reduce one bounded block to each member's top-k neighbors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import expand_ranges, slice_by_size, to_list_array

CELLS_PER_PASS = 2**20
PAIRS_PER_PASS = 2**18
SIMILARITY_LEVELS = 128
FOLD_BYTES = 8 * 2**20
# A word code packs the word ID into the high bits and its user count into this many low bits.
WORD_BITS = 32


def select_top_k_neighbors(
    members: np.ndarray, partners: np.ndarray, similarity: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each member's top ``k`` entries by descending similarity.

    Ties are broken by ascending partner. ``members`` must be sorted in ascending order.
    """
    members = np.cumsum(np.diff(members, prepend=members[:1]) > 0)
    # Prune most entries with a coarse per-member histogram before sorting.
    bins = ((1 - np.sqrt(similarity)) * (SIMILARITY_LEVELS - 1)).astype(np.int64)
    total_bins = (members.max(initial=0) + 1) * SIMILARITY_LEVELS
    histogram = np.bincount(members * SIMILARITY_LEVELS + bins, minlength=total_bins)
    histogram = histogram.reshape(-1, SIMILARITY_LEVELS)
    preceding_counts = histogram.cumsum(axis=1) - histogram
    candidates = np.flatnonzero(preceding_counts[members, bins] < k)
    ordered = candidates[
        np.lexsort((partners[candidates], -similarity[candidates], members[candidates]))
    ]
    rank = np.arange(len(ordered)) - np.searchsorted(members[ordered], members[ordered])
    return ordered[rank < k]


def find_neighbors_in_block(learners: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` neighbors in a block by Jaccard similarity of ``words``."""
    learners = learners.sort_by("user_id").combine_chunks()
    row_idx = np.asarray(pc.list_parent_indices(learners["words"]))
    lemmas = pc.list_flatten(learners["words"]).combine_chunks()
    word_ids = np.asarray(lemmas.dictionary_encode().indices)
    is_shared = np.bincount(word_ids) > 1
    col_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[word_ids]

    overlaps = np.zeros((len(learners), len(learners)), np.int32)
    step = max(CELLS_PER_PASS // len(learners), 1)
    for start in range(0, is_shared.sum(), step):
        has_word = np.zeros(
            (len(learners), min(step, is_shared.sum() - start)), np.float32
        )
        in_chunk = (col_idx >= start) & (col_idx < start + step)
        has_word[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (has_word @ has_word.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)

    sizes = np.bincount(row_idx, minlength=len(learners))
    user_idx, neighbor_idx = np.nonzero(overlaps)
    shared_counts = overlaps[user_idx, neighbor_idx]
    similarity = shared_counts / (sizes[user_idx] + sizes[neighbor_idx] - shared_counts)
    top_k_idx = select_top_k_neighbors(user_idx, neighbor_idx, similarity, k)
    return pa.table(
        {
            "user_id": learners["user_id"].take(user_idx[top_k_idx]),
            "other_user_id": learners["user_id"].take(neighbor_idx[top_k_idx]),
            "shared_words": shared_counts[top_k_idx],
            "similarity": similarity[top_k_idx],
        }
    )


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``word`` with its co-occurring ``words`` and their shared user ``counts``.

    Only the users' word lists stay in memory. Counts are streamed a few words at a time.
    """
    word_lists = pa.chunked_array([batch["words"] for batch in batches])
    words, sizes = _flatten(word_lists)
    ones = to_list_array(pa.array(np.ones_like(words)), sizes)
    yield from _sum_pair_counts(
        pa.table({"anchors": word_lists, "words": word_lists, "counts": ones})
    )


def rank_neighbors(
    batches: Iterator[pa.RecordBatch], k: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate partial pair counts and yield each anchor's top ``k`` neighbors.

    Each row adds its ``counts`` to the pairs in the cross product of its ``anchors`` and ``words``.
    Rows are aggregated incrementally, so memory scales with distinct pairs rather than users.
    """
    buffer, aggregated_bytes, pending_bytes = [], 0, 0
    for rows in _split_batches(batches):
        buffer.append(rows)
        pending_bytes += rows.nbytes
        # Wait until pending rows exceed the aggregate's size to keep re-aggregation cost linear.
        if pending_bytes > max(FOLD_BYTES, aggregated_bytes):
            sums = pa.Table.from_batches(_sum_pair_counts(pa.concat_tables(buffer)))
            anchors = to_list_array(sums["word"].combine_chunks(), np.ones(len(sums)))
            buffer = [
                pa.table([anchors, sums["words"], sums["counts"]], schema=rows.schema)
            ]
            aggregated_bytes, pending_bytes = sums.nbytes, 0
    for word, neighbor, shared in _sum_cells(pa.concat_tables(buffer)):
        is_frequent = shared >= min_shared
        word = word[is_frequent]
        neighbor = neighbor[is_frequent]
        shared = shared[is_frequent]
        similarity = shared / (word % 2**WORD_BITS + neighbor % 2**WORD_BITS - shared)
        columns = {
            "word": word,
            "other": neighbor,
            "shared_users": shared,
            "similarity": similarity,
        }
        yield pa.record_batch(columns).take(
            select_top_k_neighbors(word, neighbor, similarity, k)
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split batches at row boundaries to avoid aggregating many long rows at once."""
    for batch in batches:
        rows = pa.table(batch).select(["anchors", "words", "counts"])
        for chunk in slice_by_size(
            np.asarray(pc.list_value_length(rows["words"])), PAIRS_PER_PASS
        ):
            yield rows[chunk]


def _sum_pair_counts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Aggregate pair counts into one row per anchor ``word``."""
    for word, neighbor, count in _sum_cells(rows):
        anchors, sizes = np.unique(word, return_counts=True)
        list_arrays = (
            to_list_array(pa.array(values), sizes) for values in (neighbor, count)
        )
        yield pa.record_batch([anchors, *list_arrays], ["word", "words", "counts"])


def _sum_cells(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted (anchor, neighbor, count) arrays per chunk of anchors, excluding self-pairs."""
    (words, sizes), (counts, _) = _flatten(rows["words"]), _flatten(rows["counts"])
    anchors, anchor_counts = _flatten(rows["anchors"])
    vocabulary, words = np.unique(words, return_inverse=True)
    offsets = np.cumsum(sizes) - sizes
    anchor_order = np.argsort(anchors)
    row_idx = np.repeat(np.arange(len(rows)), anchor_counts)[anchor_order]
    codes, group_starts, group_ids = np.unique(
        anchors[anchor_order], return_index=True, return_inverse=True
    )
    bounds = np.append(group_starts, len(anchors))
    for chunk in slice_by_size(
        np.add.reduceat(sizes[row_idx], group_starts), PAIRS_PER_PASS
    ):
        span = slice(bounds[chunk.start], bounds[chunk.stop])
        value_idx, range_idx = expand_ranges(
            offsets[row_idx[span]], sizes[row_idx[span]]
        )
        pair_keys = (group_ids[span] - chunk.start)[range_idx] * len(
            vocabulary
        ) + words[value_idx]
        if (chunk.stop - chunk.start) * len(vocabulary) <= 16 * len(pair_keys):
            sums = np.bincount(pair_keys, counts[value_idx])
            pair_keys = np.flatnonzero(sums)
            sums = sums[sums > 0]
        else:
            pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
            sums = np.bincount(inverse, counts[value_idx])
        word = codes[chunk][pair_keys // len(vocabulary)]
        neighbor = vocabulary[pair_keys % len(vocabulary)]
        not_self_pair = word != neighbor
        yield word[not_self_pair], neighbor[not_self_pair], sums[not_self_pair].astype(
            np.int64
        )


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )
