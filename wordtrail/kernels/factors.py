"""Exact top-k search and least squares for non-negative factor vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import to_list_array, to_matrix

WORDS_PER_LEAF = 256
CELLS_PER_PASS = 2**21
LOW_BITS_MASK = 2**32 - 1
NO_WORD = -1
MAX_DESCENT_SWEEPS = 2000


class WordIndex:
    """Index for maximum inner product search over words, with ties broken by ascending lemma.

    Similar vectors are grouped into k-d tree leaves (``pages``). A query prunes any leaf whose
    upper bound cannot beat its current top k, so it scores only a small part of the vocabulary.
    """

    def __init__(self, words: pa.Table) -> None:
        words = words.sort_by("lemma")
        self.lemmas = words["lemma"].combine_chunks()
        self.vectors = to_matrix(words["factors"])
        self.pages = list(_split_into_leaves(self.vectors))
        norms = np.linalg.norm(self.vectors, axis=1)
        self.corners = np.array([self.vectors[leaf].max(axis=0) for leaf in self.pages])
        self.centres = np.array(
            [self.vectors[leaf].mean(axis=0) for leaf in self.pages]
        )
        self.longest = np.array([norms[leaf].max() for leaf in self.pages])

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Return ``label``, ``rank``, ``lemma`` and ``score`` for each query's top ``k`` words.

        Words in the query's ``excluded`` list are skipped.
        """
        top_k = np.full((len(queries), k), NO_WORD)
        chunk_size = max(CELLS_PER_PASS // max(len(self.pages), WORDS_PER_LEAF), 1)
        for start in range(0, len(queries) if self.pages else 0, chunk_size):
            top_k[start : start + chunk_size] = self._best_entries(
                queries.slice(start, chunk_size), k
            )
        query_idx, rank_idx = np.nonzero(top_k != NO_WORD)
        scores, word_ids = _unpack(top_k[query_idx, rank_idx])
        return pa.table(
            {
                "label": queries["label"].take(query_idx),
                "rank": pa.array(rank_idx + 1, pa.int32()),
                "lemma": self.lemmas.take(word_ids),
                "score": scores,
            }
        )

    def _best_entries(self, queries: pa.Table, k: int) -> np.ndarray:
        """Return each query's top ``k`` packed entries in descending order."""
        vectors = to_matrix(queries["factors"])
        excluded_keys = self._banned(queries["excluded"])
        norms = np.linalg.norm(vectors, axis=1)
        bounds = np.minimum(self.corners @ vectors.T, np.outer(self.longest, norms)) * (
            1 + 1e-9
        )
        bounds = _pack(bounds, np.array([leaf[:1] for leaf in self.pages]))
        top_k = np.full((len(vectors), k), NO_WORD)
        thresholds = top_k[:, 0]

        def scan_leaf(leaf_id: int, rows: np.ndarray) -> None:
            leaf = self.pages[leaf_id]
            entries = _pack(vectors[rows] @ self.vectors[leaf].T, leaf)
            if len(excluded_keys):
                row, column = np.nonzero(entries > thresholds[rows, None])
                keys = rows[row] << 32 | leaf[column]
                is_excluded = (
                    excluded_keys.take(
                        np.searchsorted(excluded_keys, keys), mode="clip"
                    )
                    == keys
                )
                entries[row[is_excluded], column[is_excluded]] = NO_WORD
            # np.partition puts the k-th best entry in the first column, which `thresholds` views.
            top_k[rows] = np.partition(np.hstack([top_k[rows], entries]), -k)[:, -k:]
            bounds[leaf_id, rows] = NO_WORD

        seed_leaves = (self.centres @ vectors.T).argmax(axis=0)
        for leaf_id in np.unique(seed_leaves):
            scan_leaf(leaf_id, np.flatnonzero(seed_leaves == leaf_id))
        candidate_leaves = np.flatnonzero((bounds > thresholds).any(axis=1))
        for leaf_id in candidate_leaves[np.argsort(-self.longest[candidate_leaves])]:
            scan_leaf(leaf_id, np.flatnonzero(bounds[leaf_id] > thresholds))
        return np.sort(top_k)[:, ::-1]

    def _banned(self, excluded: pa.ChunkedArray) -> np.ndarray:
        """Return the excluded (query row, word ID) pairs as sorted, packed integer keys."""
        word_ids = pc.index_in(pc.list_flatten(excluded), self.lemmas)
        rows = np.repeat(
            np.arange(len(excluded)), np.asarray(pc.list_value_length(excluded))
        )
        return np.sort(
            rows[np.asarray(word_ids.is_valid())] << 32
            | np.asarray(word_ids.drop_null())
        )


def _split_into_leaves(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each leaf's sorted row indices, splitting at the highest-variance axis's midpoint."""
    stack = [np.arange(len(vectors))] if len(vectors) else []
    while stack:
        rows = stack.pop()
        if len(rows) <= WORDS_PER_LEAF:
            yield np.sort(rows)
            continue
        values = vectors[rows, vectors[rows].var(axis=0).argmax()]
        num_below_midpoint = (values < (values.min() + values.max()) / 2).sum()
        min_child_size = len(rows) // 8
        split_idx = np.clip(
            num_below_midpoint, min_child_size, len(rows) - min_child_size
        )
        stack += np.split(rows[np.argsort(values, kind="stable")], [split_idx])


def _pack(scores: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Pack each score and word ID into one sort key, with lower IDs ranking higher on ties.

    Relies on non-negative floats sorting in the same order as their bit patterns.
    """
    packed = np.abs(scores, dtype=np.float32).view(np.int32).astype(np.int64)
    packed <<= 32
    packed |= LOW_BITS_MASK - word_ids
    return packed


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (packed >> 32).astype(np.int32).view(np.float32), LOW_BITS_MASK - (
        packed & LOW_BITS_MASK
    )


def solve_non_negative(systems: pa.Array, num_factors: int) -> pa.Array:
    """For each flattened ``[A | b]``, find the ``x >= 0`` that minimizes ``x'Ax / 2 - b'x``.

    Uses coordinate descent, and stops updating each system as soon as it converges.
    """
    augmented = to_matrix(systems).reshape(-1, num_factors, num_factors + 1)
    solutions = np.zeros((len(augmented), num_factors))
    active = np.arange(len(augmented))
    for _ in range(MAX_DESCENT_SWEEPS):
        if not len(active):
            break
        system, x = augmented[active], solutions[active]
        for i in range(num_factors):
            residual = system[:, i, num_factors] - (system[:, i, :num_factors] * x).sum(
                axis=1
            )
            x[:, i] = np.maximum(x[:, i] + residual / system[:, i, i], 0)
        max_delta = np.abs(x - solutions[active]).max(axis=1)
        solutions[active] = x
        active = active[max_delta > 1e-9 * x.max(axis=1)]
    return to_list_array(
        pa.array(solutions.ravel(), pa.float32()), np.full(len(solutions), num_factors)
    )
