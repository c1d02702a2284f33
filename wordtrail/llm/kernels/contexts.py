"""Vectorized byte n-gram extraction and code length computation with static context trees.

An *n-gram* packs a byte and its preceding bytes into one integer: a sentinel 1 bit followed by the
bytes in order. Shifting out the last byte gives its context, and the empty context is 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import expand_ranges, slice_texts_by_bytes, to_list_array
from wordtrail.llm.kernels.words import texts_to_bytes

BATCH_BYTES = 2 * 2**20


class CodeLengthTable(NamedTuple):
    """A lookup table of code lengths in bits, with keys in ascending order."""

    keys: np.ndarray
    bits: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key was found and its code length, or 0 if it is missing."""
        indices = np.searchsorted(self.keys, keys)
        found = self.keys.take(indices, mode="clip") == keys
        return found, self.bits.take(indices, mode="clip") * found


class ContextTree(NamedTuple):
    """One language's code lengths for the bytes seen in each context and for context escapes."""

    symbols: CodeLengthTable
    escapes: CodeLengthTable

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte, backing off to shorter contexts."""
        ngrams, bits = ngrams.copy(), np.zeros(len(ngrams))
        for length in range(order + 1, 0, -1):
            rows = np.flatnonzero(ngrams >> 8 * length)
            seen, symbol_bits = self.symbols.look_up(ngrams[rows])
            _, escape_bits = self.escapes.look_up(ngrams[rows] >> 8)
            bits[rows] += np.where(seen, symbol_bits, escape_bits)
            ngrams[rows] = np.where(seen, 0, _ngram_suffix(ngrams[rows], length - 1))
        return bits


def count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language of the longest n-gram ending at each byte position."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in slice_texts_by_bytes(texts, BATCH_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(*texts_to_bytes(texts[rows]), order)
                ).flatten()
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})


def compute_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> pa.ListArray:
    """Return each text's total code length in bits under each context tree."""
    lengths = np.zeros((len(texts), len(trees)))
    for rows in slice_texts_by_bytes(texts, BATCH_BYTES):
        data, offsets = texts_to_bytes(texts[rows])
        encoded = pc.dictionary_encode(_extract_ngrams(data, offsets, order))
        ngrams, ranks = np.unique(np.asarray(encoded.dictionary), return_inverse=True)
        codes = np.asarray(encoded.indices, np.intp)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            bits = tree.code_lengths(ngrams, order)[ranks][codes]
            lengths[rows.start + nonempty_rows, column] = np.add.reduceat(
                bits, offsets[nonempty_rows]
            )
    return to_list_array(pa.array(lengths.ravel()), np.full(len(texts), len(trees)))


def _extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return one n-gram per byte, with up to ``order`` bytes of context from the same text."""
    padded = np.append(np.zeros(7, np.uint8), data)
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    ngrams = _ngram_suffix(byte_windows.astype(np.int64), order + 1)
    prefix_idx, text_idx = expand_ranges(
        offsets[:-1], np.minimum(np.diff(offsets), order)
    )
    ngrams[prefix_idx] = _ngram_suffix(
        ngrams[prefix_idx], prefix_idx - offsets[text_idx] + 1
    )
    return ngrams


def _ngram_suffix(ngrams: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    sentinel_bit = 1 << 8 * n_bytes
    return ngrams & sentinel_bit - 1 | sentinel_bit
