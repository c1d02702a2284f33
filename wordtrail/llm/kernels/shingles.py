"""Shingle sets and their PartEnum signatures, for one block of texts at a time."""

from fractions import Fraction
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import (
    expand_ranges,
    slice_by_size,
    slice_texts_by_bytes,
    to_list_array,
)
from wordtrail.llm.kernels.forest import union_components
from wordtrail.llm.kernels.parcels import ShuffleRouter
from wordtrail.llm.kernels.words import find_words, hash_windows, hash_words, mix_bits

CELLS = 3
# Just over 0.5 parts per difference is enough. The extra parts let sets skip frequent signatures.
PARTS_PER_DIFFERENCE = 0.7
COLUMNS_PER_PASS = 1024
LINKS_PER_PASS = 2**18


class Signatures(NamedTuple):
    """Signatures for a batch of sets. Set ``i`` has entries ``2i`` and ``2i + 1``, one per band."""

    values: np.ndarray  # one row per part, one column per cell that may be omitted
    entries: np.ndarray  # entry index of each part
    allowances: np.ndarray  # per entry, the maximum Hamming distance to a similar set

    def tags(self, n_shards: int) -> np.ndarray:
        """Return compact keys for counting signatures: a shard ID and 32 more hash bits."""
        return (
            (self.values >> 32) % n_shards << 32 | self.values & 2**32 - 1
        ).astype(np.int64)


def build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A short text is a single shingle."""
    sets = []
    for rows in slice_texts_by_bytes(texts):
        words = find_words(pc.ascii_lower(texts[rows]))
        counts = np.maximum(words.counts - length + 1, words.counts > 0)
        starts, doc_idx = expand_ranges(words.firsts, counts)
        hashes = hash_windows(
            hash_words(words), starts, np.minimum(words.counts, length)[doc_idx]
        )
        for shingles in map(np.sort, np.split(hashes, np.cumsum(counts))[:-1]):
            sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
    return sets


def fingerprint_sets(texts: pa.Array, length: int) -> pa.StructArray:
    """Return the size of each text's shingle set and a fingerprint shared by identical sets."""
    records = [
        (len(shingles), blake2b(shingles, digest_size=16).digest())
        for rows in slice_texts_by_bytes(texts)
        for shingles in build_shingle_sets(texts[rows], length)
    ]
    return pa.array(
        records, pa.struct({"n_shingles": pa.int64(), "fingerprint": pa.binary()})
    )


def sign(sets: list[np.ndarray], threshold: Fraction) -> Signatures:
    """Compute signatures for each set's size band and the next, so similar sets share a band.

    Each band partitions the shingles into parts of three cells. The number of parts exceeds half
    the maximum Hamming distance between similar sets, so in some part they differ in at most one
    cell and share the signature that covers the other two.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.fromiter(map(len, sets), np.int64).repeat(2)
    band_ends = [0, denominator // numerator]
    while band_ends[-2] < sizes.max(initial=0):
        band_ends.append((band_ends[-1] + 1) * denominator // numerator)
    bands = np.searchsorted(band_ends, sizes) + np.arange(len(sizes)) % 2
    max_sizes = np.array(band_ends)[bands]

    def max_hamming_distance(combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    n_parts = (PARTS_PER_DIFFERENCE * max_hamming_distance(2 * max_sizes)).astype(
        np.int64
    ) + 1
    cell_offsets = CELLS * (np.cumsum(n_parts) - n_parts)
    shingles = np.concatenate([np.empty(0, np.uint64), *sets])
    cell_hashes = np.zeros(CELLS * n_parts.sum(), np.uint64)
    for band_offset in (0, 1):
        entry_idx = np.repeat(np.arange(band_offset, len(sizes), 2), sizes[::2])
        cell_idx = (shingles >> 32).view(np.int64) * CELLS * n_parts[entry_idx] >> 32
        np.add.at(cell_hashes, cell_offsets[entry_idx] + cell_idx, shingles)

    part_idx, entries = expand_ranges(0, n_parts)
    cell_hashes = cell_hashes.reshape(-1, CELLS)
    subset_ids = ((bands[entries] << 32) + CELLS * part_idx)[:, None] + np.arange(CELLS)
    values = mix_bits(
        cell_hashes.sum(axis=1, keepdims=True) - cell_hashes + mix_bits(subset_ids)
    )
    max_match_sizes = np.minimum(max_sizes, sizes * denominator // numerator)
    return Signatures(values, entries, max_hamming_distance(sizes + max_match_sizes))


def count_block_signatures(
    texts: pa.Table, length: int, threshold: Fraction, route: ShuffleRouter
) -> pa.Table:
    """Count a block's signatures and send the partial counts to their shards."""
    block_id, (_, sets) = texts["address"][0].as_py(), _get_node_shingle_sets(
        texts, length
    )
    tags, counts = np.unique(
        sign(sets, threshold).tags(route.destinations), return_counts=True
    )
    partial_counts = {
        "to": tags >> 32,
        "block": np.full(len(tags), block_id),
        "tag": tags,
        "count": counts,
    }
    return pa.table(route.send(block_id, partial_counts))


def aggregate_signature_counts(
    payloads: pa.Table, route: ShuffleRouter, return_route: ShuffleRouter
) -> pa.Table:
    """Sum a shard's signature counts and send totals greater than 1 back to the blocks."""
    partial_counts = route.receive(payloads["parcel"])
    _, tag_idx = np.unique(partial_counts["tag"], return_inverse=True)
    totals = np.bincount(tag_idx, partial_counts["count"]).astype(np.int64)[tag_idx]
    responses = pa.table(
        {"to": partial_counts["block"], "tag": partial_counts["tag"], "count": totals}
    )
    return pa.table(
        return_route.send(payloads["address"][0].as_py(), responses.filter(totals > 1))
    )


def select_candidate_signatures(
    texts: pa.Table, totals: pa.Table, length: int, threshold: Fraction, n_shards: int
) -> pa.Table:
    """Return a block's candidate sets and the signatures to use as their join keys.

    A set needs only enough of its rarest signatures that mismatching them all would exceed the
    maximum Hamming distance. If no other set shares any of those signatures, it has no match.
    """
    nodes, sets = _get_node_shingle_sets(texts, length)
    signatures = sign(sets, threshold)
    counts = _look_up_counts(signatures.tags(n_shards), totals)
    set_idx, values = _select_rarest_shared_signatures(signatures, counts)
    rows, signatures_per_set = np.unique(set_idx, return_counts=True)
    part_to_set = signatures.entries // 2
    typicality = np.bincount(part_to_set, np.log(counts.min(axis=1))) / np.bincount(
        part_to_set
    )
    return pa.table(
        {
            "node": nodes.take(rows),
            "n_shingles": pa.array([len(sets[row]) for row in rows], pa.int64()),
            "typicality": typicality[rows],
            "shingles": pa.array(
                [sets[row].view(np.int64) for row in rows], pa.list_(pa.int64())
            ),
            "signatures": to_list_array(
                pa.array(values.view(np.int64)), signatures_per_set
            ),
        }
    )


def compare_tiles(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Match sets by Jaccard similarity between tiles ``left`` and ``right``, which may be equal.

    Intersection sizes come from one matrix product, in which shingles that occur in the same sets
    share a column. Each linked ``node`` is returned with a single ``root``.
    """
    tiles = np.asarray(sets["tile"])
    sizes = np.asarray(pc.list_value_length(sets["shingles"]))
    left, right = (
        np.flatnonzero(tiles == sets[side][0].as_py()) for side in ("left", "right")
    )
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    shingle_idx = np.unique(pc.list_flatten(sets["shingles"]), return_inverse=True)[1]
    is_shared = np.bincount(shingle_idx) > 1
    membership_hashes = np.zeros(len(is_shared), np.uint64)
    np.add.at(membership_hashes, shingle_idx, mix_bits(set_idx))
    shingle_to_column = np.unique(membership_hashes * is_shared, return_inverse=True)[1]
    weights = np.bincount(shingle_to_column, is_shared)
    column_idx = shingle_to_column[shingle_idx]

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(weights), COLUMNS_PER_PASS):
        pass_weights = weights[start : start + COLUMNS_PER_PASS]
        incidence = np.zeros((len(sets), len(pass_weights)))
        in_pass = column_idx - column_idx % COLUMNS_PER_PASS == start
        incidence[set_idx[in_pass], column_idx[in_pass] - start] = 1
        overlaps += (incidence[left] * pass_weights) @ incidence[right].T

    numerator, denominator = map(float, threshold.as_integer_ratio())
    overlaps *= numerator + denominator
    overlaps -= numerator * sizes[left, None]
    is_match = overlaps >= numerator * sizes[right]
    roots = np.arange(len(sets))
    for rows in slice_by_size(is_match.sum(axis=1), LINKS_PER_PASS):
        src, dst = np.nonzero(is_match[rows])
        union_components(roots, left[rows][src], right[dst])
    links = pa.table({"node": sets["node"], "root": sets["node"].take(roots)})
    return links.filter(roots != np.arange(len(sets)))


def _get_node_shingle_sets(
    block: pa.Table, length: int
) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
    """Join a block's nodes to its texts on ``key`` and return the nodes and their shingle sets."""
    nodes, texts = (
        block.select(["key", name]).drop_null() for name in ("node", "text")
    )
    node_texts = texts["text"].take(
        pc.index_in(nodes["key"], texts["key"].combine_chunks())
    )
    return nodes["node"], build_shingle_sets(node_texts.combine_chunks(), length)


def _look_up_counts(tags: np.ndarray, totals: pa.Table) -> np.ndarray:
    indices = pc.index_in(tags.ravel(), totals["tag"].combine_chunks()).fill_null(-1)
    return np.append(totals["count"], 1)[np.asarray(indices)].reshape(tags.shape)


def _select_rarest_shared_signatures(
    signatures: Signatures, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set indices and values of required signatures that also occur in other sets.

    One difference in a part changes up to two of its signatures; changing the third takes another.
    """
    values, entries, max_distances = signatures
    is_unique = counts == 1
    min_distances = np.bincount(entries, is_unique.any(axis=1)) + np.bincount(
        entries, is_unique.all(axis=1)
    )
    is_candidate = (min_distances <= max_distances)[entries]
    values = values[is_candidate].ravel()
    counts = counts[is_candidate].ravel()
    entries = np.repeat(entries[is_candidate], CELLS)

    order = np.lexsort((values, counts, entries))
    ranks = np.argsort(order).reshape(-1, CELLS)
    costs = np.zeros(len(order), np.int64)
    costs[ranks.min(axis=1)] = costs[ranks.max(axis=1)] = 1
    prefix_costs = np.cumsum(costs) - costs
    prefix_costs -= prefix_costs[np.searchsorted(entries, entries)]
    is_selected = (prefix_costs <= max_distances[entries]) & (counts[order] > 1)
    return entries[is_selected] // 2, values[order][is_selected]
