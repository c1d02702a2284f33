"""Vectorized word splitting and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtrail.kernels.arrays import expand_ranges, slice_by_size

# Odd multipliers: the golden ratio and the two constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
BATCH_BYTES = 2**20
ROW_BYTES = 16


class WordSpans(NamedTuple):
    """Concatenated text bytes, with text and word offsets and the word count per text."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets, the inverse of :func:`texts_to_bytes`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def release_memory() -> None:
    """Release unused Arrow memory. NumPy cannot reuse it, so their peak usage would add up."""
    pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group whole rows into lists of small batches, each list about ``block_bytes`` of ``text``."""
    block, buffered_bytes = [], 0
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0)) + ROW_BYTES
        for rows in slice_by_size(sizes, min(block_bytes, BATCH_BYTES)):
            block.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
            if buffered_bytes >= block_bytes:
                yield block
                block, buffered_bytes = [], 0
                release_memory()
    if buffered_bytes:
        yield block
        release_memory()


def find_words(texts: pa.Array) -> WordSpans:
    """Find word spans by splitting on ASCII whitespace (bytes 9 to 13 and 32)."""
    data, offsets = texts_to_bytes(texts)
    is_word_byte = (data != 32) & (data - 9 > 4)
    prev_is_word = np.append(False, is_word_byte)
    next_is_word = np.append(is_word_byte, False)
    is_boundary = ~(prev_is_word & next_is_word)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_is_word)
    ends = np.flatnonzero(is_boundary & prev_is_word)
    return WordSpans(
        data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + GOLDEN
    values = (values ^ values >> 30) * MIX_1
    values = (values ^ values >> 27) * MIX_2
    return values ^ values >> 31


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its 8-byte segments."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    byte_windows = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    n_segments = (words.ends - words.starts + 7) // 8
    segment_idx, word_idx = expand_ranges(0, n_segments)
    offsets = words.starts[word_idx] + 8 * segment_idx
    remaining_bytes = (words.ends[word_idx] - offsets).astype(np.uint64)
    segments = byte_windows[offsets] << 8 * (8 - np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix_bits(mix_bits(segments) + remaining_bytes),
        np.cumsum(n_segments) - n_segments,
    )


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int = MIX_1
) -> np.ndarray:
    """Compute Rabin-Karp hashes of word windows: polynomials in an odd ``base``, modulo 2**64.

    All windows share one prefix sum, so the cost does not depend on window length.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return mix_bits(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
