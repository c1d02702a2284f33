"""Vectorized dictionary-based segmentation for a batch of texts.

Texts are concatenated into one array of code points, with a boundary marker before and after each.
Every dictionary match is a *candidate*; a segmentation is a path through the candidate lattice.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import expand_ranges, to_list_array

SPACE = 0x20
BOUNDARY_CODE_POINT = 0x110000
CODE_POINT_BITS = 21

# Sentinel entry indices. They refer to the two rows appended to the cost tables.
UNKNOWN = -2
BOUNDARY = -1

# Cost of an unknown code point, and the POS tags that link costs use for a text's start and end.
UNKNOWN_COST = 10_000
BOS_TAG = "BOS"
EOS_TAG = "EOS"


class Candidates(NamedTuple):
    """Candidate matches, sorted by start position and then by priority.

    ``start`` and ``end`` are positions in the sequence of non-space code points.
    """

    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray

    def first_at_each_place(self) -> np.ndarray:
        """Return the index of each position's first candidate, followed by the candidate count."""
        return np.append(0, np.cumsum(np.bincount(self.start)))

    def unavoidable(self) -> np.ndarray:
        """Return a mask of the required candidates, which overlap no other candidate.

        The span between two required candidates can be solved independently.
        """
        max_prev_end = np.append(0, np.maximum.accumulate(self.end)[:-1])
        return (max_prev_end <= self.start) & (np.bincount(self.start)[self.start] == 1)


class Lattice:
    """Segments texts by longest match, or by lowest total cost if ``links`` is provided."""

    def __init__(self, entries: pa.Table, links: pa.Table | None = None) -> None:
        entries = _select_lowest_cost_entries(
            entries, ["surface"] if links is None else ["surface", "pos1"]
        )
        entries = entries.sort_by([("surface", "ascending"), ("entry_id", "ascending")])
        self.features = entries.drop_columns("word_cost").combine_chunks()
        self._index_surfaces(entries["surface"].to_pylist())
        self.costs = None if links is None else CostModel(entries, links)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into morphemes with dictionary columns, ``start`` offset and ``cost``."""
        strings = texts.fill_null("").to_pylist()
        encoded = " ".join(["", *strings, ""]).encode("utf-32-le")
        code_points = np.frombuffer(encoded, np.uint32).astype(np.int64)
        boundaries = np.cumsum([0, *(len(text) + 1 for text in strings)])
        code_points[boundaries] = BOUNDARY_CODE_POINT
        positions = np.flatnonzero(code_points != SPACE)

        candidates = self._candidates(code_points, positions)
        if self.costs is None:
            path = _trace_path(
                candidates, candidates.first_at_each_place()[candidates.end]
            )
            costs = np.zeros(len(path), np.int64)
        else:
            path = _trace_path(candidates, self.costs.best_successors(candidates))
            costs = self.costs.along(candidates.entry[path])

        is_morpheme = candidates.entry[path] != BOUNDARY
        rows = np.cumsum(~is_morpheme)[is_morpheme] - 1
        offsets = positions[candidates.start[path[is_morpheme]]]
        columns = self._describe(
            candidates.entry[path[is_morpheme]], code_points[offsets]
        )
        columns["start"] = pa.array(offsets - boundaries[rows] - 1, pa.int32())
        columns["cost"] = pa.array(costs[is_morpheme])
        morphemes = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return to_list_array(morphemes, np.bincount(rows, minlength=len(strings)))

    def _index_surfaces(self, surfaces: list[str]) -> None:
        """Build a trie, stored as a sorted array of edges keyed by node and code point."""
        children = {np.iinfo(np.int64).max: 0}
        terminal_nodes = np.zeros(len(surfaces), np.int64)
        for row, surface in enumerate(surfaces):
            node = 0
            for character in surface:
                node = children.setdefault(
                    node << CODE_POINT_BITS | ord(character), len(children)
                )
            terminal_nodes[row] = node
        edges = np.fromiter(children, np.int64)
        self.children = np.argsort(edges)
        self.edges = edges[self.children]
        # The surfaces are sorted, so their terminal nodes are already in ascending order.
        self.first_entry = np.searchsorted(terminal_nodes, np.arange(len(edges) + 1))

    def _candidates(self, code_points: np.ndarray, positions: np.ndarray) -> Candidates:
        """Find matches by traversing the trie from all positions at once, one level per step."""
        matches = []
        start = np.arange(len(positions))
        node = np.zeros(len(positions), np.int64)
        length = 0
        unmatched = np.ones(len(positions), bool)
        while len(start):
            edge_key = node << CODE_POINT_BITS | code_points[positions[start] + length]
            edge_idx = np.searchsorted(self.edges, edge_key)
            has_edge = self.edges[edge_idx] == edge_key
            start = start[has_edge]
            node = self.children[edge_idx[has_edge]]
            length = length + 1
            first_entry = self.first_entry[node]
            entry, range_ids = expand_ranges(
                first_entry, self.first_entry[node + 1] - first_entry
            )
            matches.append((start[range_ids], start[range_ids] + length, entry))
            unmatched[start[range_ids]] = False
        start = np.flatnonzero(unmatched)
        sentinel = np.where(
            code_points[positions[start]] == BOUNDARY_CODE_POINT, BOUNDARY, UNKNOWN
        )
        matches.append((start, start + 1, sentinel))
        start, end, entry = (
            np.concatenate(column) for column in zip(*reversed(matches))
        )
        order = np.argsort(start, kind="stable")
        return Candidates(start[order], end[order], entry[order])

    def _describe(
        self, entry: np.ndarray, first_code_points: np.ndarray
    ) -> dict[str, pa.Array]:
        """Look up each entry's dictionary columns. Unknown code points get only a surface."""
        is_unknown = entry == UNKNOWN
        rows = self.features.take(pa.array(entry, mask=is_unknown))
        columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        characters = pa.array(
            map(chr, first_code_points[is_unknown].tolist()), columns["surface"].type
        )
        columns["surface"] = pc.replace_with_mask(
            columns["surface"], is_unknown, characters
        )
        return columns


class CostModel:
    """Word costs for dictionary entries, and link (transition) costs between POS tags."""

    def __init__(self, entries: pa.Table, links: pa.Table) -> None:
        left = links["left_pos"].to_pylist()
        right = links["right_pos"].to_pylist()
        tag_ids = {tag: tag_id for tag_id, tag in enumerate({*left, *right}, start=1)}

        def encode_tags(tags: list[str | None]) -> np.ndarray:
            return np.array([tag_ids.get(tag, 0) for tag in tags], np.int64)

        self.link = np.zeros((len(tag_ids) + 1, len(tag_ids) + 1), np.int64)
        self.link[encode_tags(left), encode_tags(right)] = links["link_cost"].to_numpy()
        self.word = np.append(
            entries["word_cost"].to_numpy(), [UNKNOWN_COST, 0]
        ).astype(np.int64)
        self.as_left = encode_tags([*entries["pos1"].to_pylist(), None, BOS_TAG])
        self.as_right = np.append(self.as_left[:-1], encode_tags([EOS_TAG]))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the link cost from each ``left`` entry to the corresponding ``right`` entry."""
        return self.link[self.as_left[left], self.as_right[right]]

    def along(self, path: np.ndarray) -> np.ndarray:
        """Return each path entry's cost: its word cost, incoming link, and EOS link if last."""
        link_costs = self.between(path[:-1], path[1:])
        eos_costs = np.where(path[1:] == BOUNDARY, link_costs, 0)
        return self.word[path] + np.append(0, link_costs) + np.append(eos_costs, 0)

    def best_successors(self, candidates: Candidates) -> np.ndarray:
        """Return each candidate's successor on its lowest-cost path, using backward Viterbi.

        All spans between required candidates are solved together. Running backwards breaks ties
        in favor of the higher-priority candidate at the first position where two paths differ.
        """
        start, end, entry = candidates
        offsets = candidates.first_at_each_place()
        is_required = candidates.unavoidable()
        successor = np.full(len(start), len(start))
        suffix_cost = np.zeros(len(start), np.int64)
        distance = start[is_required][np.cumsum(is_required)[:-1]] - start[:-1]
        by_distance = np.argsort(distance, kind="stable")
        for level in np.split(
            by_distance, np.flatnonzero(np.diff(distance[by_distance])) + 1
        ):
            num_successors = offsets[end[level] + 1] - offsets[end[level]]
            next_idx, range_ids = expand_ranges(offsets[end[level]], num_successors)
            total_cost = (
                self.between(entry[level][range_ids], entry[next_idx])
                + suffix_cost[next_idx]
            )
            group_starts = np.cumsum(num_successors) - num_successors
            min_cost = np.minimum.reduceat(total_cost, group_starts)
            min_cost_idx = np.where(
                total_cost == min_cost[range_ids], next_idx, len(start)
            )
            successor[level] = np.minimum.reduceat(min_cost_idx, group_starts)
            suffix_cost[level] = np.where(
                is_required[level], 0, min_cost + self.word[entry[level]]
            )
        return successor


def _select_lowest_cost_entries(entries: pa.Table, key_columns: list[str]) -> pa.Table:
    """Deduplicate entries on ``key_columns``, keeping the lowest cost, then the lowest ID.

    The other entries with the same key could never be selected.
    """
    by_cost = entries.sort_by([("word_cost", "ascending"), ("entry_id", "ascending")])
    rows = by_cost.select(key_columns).append_column(
        "row", pa.array(np.arange(len(by_cost)))
    )
    return by_cost.take(
        rows.group_by(key_columns).aggregate([("row", "min")])["row_min"]
    )


def _trace_path(candidates: Candidates, successor: np.ndarray) -> np.ndarray:
    """Follow successors from all required candidates at once, and return the visited indices."""
    visited = np.append(candidates.unavoidable(), True)
    frontier = np.flatnonzero(visited[:-1])
    while len(frontier):
        frontier = successor[frontier]
        frontier = frontier[~visited[frontier]]
        visited[frontier] = True
    return np.flatnonzero(visited[:-1])


def segment_with_entries(
    texts: pa.Array, entries: pa.Array, links: pa.Table | None
) -> pa.ListArray:
    """Segment texts, given the list of dictionary entries that occur in each one."""
    table = pa.Table.from_struct_array(pc.list_flatten(entries))
    _, unique_idx = np.unique(table["entry_id"].to_numpy(), return_index=True)
    return Lattice(table.take(unique_idx), links).split(texts)
