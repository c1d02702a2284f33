"""SentencePiece encoding kernels that process one block of texts or one shard of chunks."""

import re
from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wordtrail.kernels.arrays import slice_by_size, slice_texts_by_bytes, to_list_array
from wordtrail.llm.kernels.parcels import (
    ShuffleRouter,
    pack,
    pack_column,
    unpack,
    unpack_column,
)
from wordtrail.llm.kernels.words import (
    WordSpans,
    hash_words,
    bytes_to_texts,
    iter_text_blocks,
    texts_to_bytes,
)

WORD_BOUNDARY_MARKER = "▁"
# When appended to a serialized model, this normalizer message clears the character map and
# disables the dummy prefix and whitespace collapsing.
NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
CHUNKS_PER_BATCH = 2**17
MERGE_THRESHOLD_CHUNKS = 2**18


class PieceModel:
    """A SentencePiece model whose pieces never cross word boundaries."""

    def __init__(self, proto: bytes) -> None:
        self.proto = proto
        model = SentencePieceProcessor(model_proto=proto)
        pieces = model.id_to_piece(list(range(len(model))))
        if cross_word_pieces := [
            piece
            for piece in pieces
            if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        ]:
            raise ValueError(
                f"Pieces such as {cross_word_pieces[0]!r} cross from one word into the next."
            )
        self.begin = model.bos_id()
        self.end = model.eos_id()
        self.splits_lines = "<0x0A>" in pieces and not any(
            "\n" in piece for piece in pieces
        )

    @cached_property
    def whole(self) -> SentencePieceProcessor:
        """The processor for the unmodified model."""
        return SentencePieceProcessor(model_proto=self.proto, num_threads=1)

    @cached_property
    def bare(self) -> SentencePieceProcessor:
        """The processor with normalization disabled, for already normalized text."""
        return SentencePieceProcessor(
            model_proto=self.proto + NO_NORMALIZATION, num_threads=1
        )

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Normalize and split texts, returning the chunks and the chunk count per text.

        A chunk is a word with its leading boundary markers, or a newline if no piece contains one.
        """
        normalized = [self.whole.normalize(text or "") for text in texts.to_pylist()]
        data, offsets = texts_to_bytes(pa.array(normalized, pa.large_string()))
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + 3] = False
        is_boundary[offsets] = True
        if self.splits_lines:
            newlines = np.flatnonzero(data == 10)
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return bytes_to_texts(data, chunk_offsets), np.diff(
            np.searchsorted(chunk_offsets, offsets)
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as a list of token IDs."""
        batches = (chunks[rows].to_pylist() for rows in slice_texts_by_bytes(chunks))
        return pa.concat_arrays(
            [
                pa.array(self.bare.encode(batch) if batch else [], pa.list_(pa.int32()))
                for batch in batches
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text, preserving nulls."""
        id_lists = (
            row.values.to_numpy().tolist() if row.is_valid else None for row in ids
        )
        texts = (
            row if row is None else self.whole.decode([row])[0] for row in id_lists
        )
        return pa.array(texts, pa.string(), size=len(ids))


def index_blocks(
    batches: Iterator[pa.RecordBatch], model: PieceModel, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as one row, with distinct chunks in descending frequency order.

    The block ID is derived from its chunks, so a block never receives results for other chunks.
    """
    return (
        _index_block(block, model) for block in iter_text_blocks(batches, block_bytes)
    )


def deal_chunks(
    batches: Iterator[pa.RecordBatch], route: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's distinct chunks and their indices across tokenization shards."""
    for block in _iter_rows(batches):
        block_id = block["block"].as_py()
        chunks = _unpack_distinct_chunks(block)
        data, offsets = texts_to_bytes(chunks)
        hashes = hash_words(
            WordSpans(data, offsets, offsets[:-1], offsets[1:], np.ones(len(chunks)))
        )
        origin = {
            "block": np.full(len(chunks), block_id),
            "place": np.arange(len(chunks)),
        }
        yield route.send(
            block_id, {"to": hashes % route.destinations, "chunk": chunks, **origin}
        )


def segment_shard(
    requests: Iterator[pa.Table], model: PieceModel
) -> Iterator[pa.Table]:
    """Append token ``ids`` for each ``chunk``, using a per-shard cache to encode each only once."""
    cached_chunks = pa.array([], pa.string())
    cached_ids = model.segment(cached_chunks)
    for request in requests:
        encoded = pa.concat_arrays(
            [cached_chunks, *request["chunk"].chunks]
        ).dictionary_encode()
        cached_ids = pa.concat_arrays(
            [cached_ids, model.segment(encoded.dictionary[len(cached_chunks) :])]
        )
        yield request.append_column(
            "ids", cached_ids.take(encoded.indices[len(cached_chunks) :])
        )
        cached_chunks = encoded.dictionary


def send_ids_to_blocks(
    payloads: Iterator[pa.RecordBatch],
    model: PieceModel,
    route: ShuffleRouter,
    return_route: ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a shard's chunks and send the token IDs back to the requesting blocks."""
    for responses in segment_shard(
        route.receive_in_parts(payloads, MERGE_THRESHOLD_CHUNKS), model
    ):
        destinations = np.asarray(responses["block"]) % return_route.destinations
        yield return_route.send(
            responses["to"][0].as_py(), responses.set_column(0, "to", [destinations])
        )


def assemble_ids(
    batches: Iterator[pa.RecordBatch],
    model: PieceModel,
    return_route: ShuffleRouter,
    begin_and_end: bool,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield small batches of document IDs and their token IDs, looked up by chunk index."""
    special_ids = [model.begin, model.end] if begin_and_end else []
    for block in _iter_rows(batches):
        ids_by_chunk = _get_ids_by_chunk_index(
            block, return_route.receive(block["answers"].values), model
        )
        counts = unpack(block["counts"].as_py())
        chunk_indices = unpack(block["places"].as_py())
        doc_offsets = np.append(0, np.cumsum(counts))
        for rows in slice_by_size(counts, CHUNKS_PER_BATCH):
            offsets = doc_offsets[rows.start : rows.stop + 1]
            chunks = ids_by_chunk.take(chunk_indices[offsets[0] : offsets[-1]])
            ids = np.asarray(chunks.flatten())
            offsets = np.asarray(chunks.offsets)[offsets - offsets[0]]
            if special_ids:
                ids = np.insert(
                    ids,
                    np.repeat(offsets, 2)[1:-1],
                    np.tile(special_ids, len(offsets) - 1),
                )
            id_lists = to_list_array(pa.array(ids), np.diff(offsets) + len(special_ids))
            yield block["doc_ids"].values[rows], id_lists


def serialize_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token IDs as little-endian unsigned 32-bit integers."""
    return pa.array(
        [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
    )


def _index_block(block: list[pa.RecordBatch], model: PieceModel) -> pa.RecordBatch:
    split_batches = (model.split(batch["text"]) for batch in block)
    encoded, counts = zip(
        *((chunks.dictionary_encode(), counts) for chunks, counts in split_batches)
    )
    encoded = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()
    codes = np.asarray(encoded.indices)
    order = np.asarray(pc.sort_indices(encoded.dictionary), np.int64)
    order = order[np.argsort(-np.bincount(codes)[order], kind="stable")]
    packed_chunks = pack_column(encoded.dictionary.take(order))
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in block])
    digest = blake2b(
        b"".join([*packed_chunks, str(doc_ids[0]).encode()]), digest_size=8
    ).digest()
    return pa.record_batch(
        {
            "block": [int.from_bytes(digest, signed=True)],
            "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
            "counts": [pack(np.concatenate(counts))],
            "places": [pack(np.argsort(order).astype(np.int32)[codes])],
            "chunks": [packed_chunks],
        }
    )


def _get_ids_by_chunk_index(
    block: pa.StructScalar, responses: pa.Table, model: PieceModel
) -> pa.ListArray:
    chunks = _unpack_distinct_chunks(block)
    block_responses = responses.filter(pc.equal(responses["block"], block["block"]))
    received_indices, first_rows = np.unique(
        block_responses["place"], return_index=True
    )
    if len(received_indices) < len(chunks):
        # Rows re-read after executor loss may be grouped into different blocks, so encode locally.
        return model.segment(chunks)
    return block_responses["ids"].combine_chunks().take(first_rows)


def _unpack_distinct_chunks(block: pa.StructScalar) -> pa.StringArray:
    return unpack_column(iter(block["chunks"].as_py()), pa.string())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
