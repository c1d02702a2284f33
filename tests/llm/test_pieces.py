import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples
from wordtrail.llm.kernels.chunks import (
    PieceModel,
    assemble_ids,
    index_blocks,
    segment_shard,
)
from wordtrail.llm.kernels.parcels import ShuffleRouter
from wordtrail.llm.pieces import DEFAULT_MODEL, PieceCodec
from wordtrail.llm.queries import piece_round_trip

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r\n",
    ");\r",
    "\t",
    "the",
    "7",
    "é",
    "猫",
    "🐈",
    "<s>",
]


@pytest.fixture(scope="module")
def proto() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(proto):
    return SentencePieceProcessor(model_proto=proto, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark)


@pytest.mark.parametrize("block_bytes, long_text", [(2000, 1000), (2**24, 250_000)])
def test_encode_and_decode_match_sentencepiece(
    spark, long_routes, codec, library, block_bytes, long_text
):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, long_text)]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    encoded = codec.encode(docs, with_decoded=True, block_bytes=block_bytes)
    rows = collect_dicts(encoded.withColumn("again", codec.decode("ids")))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode(texts[row["doc_id"]] or "")
        assert row["decoded"] == row["again"] == library.decode(row["ids"])


def test_each_distinct_chunk_is_segmented_once(proto, monkeypatch):
    model, segmented = PieceModel(proto), []
    original_segment = model.segment
    monkeypatch.setattr(
        model,
        "segment",
        lambda batch: segmented.extend(batch) or original_segment(batch),
    )
    requests = (
        pa.table({"chunk": chunks}) for chunks in (["▁a", "▁b"], ["▁b", "▁c"], ["▁a"])
    )
    assert len(list(segment_shard(requests, model))) == 3
    assert [chunk.as_py() for chunk in segmented] == ["▁a", "▁b", "▁c"]


def test_encode_reuses_chunking_exchange(spark, codec):
    encoded = codec.encode(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    encoded.collect()
    assert "ReusedExchange" in get_physical_plan(encoded)


def test_block_recomputed_after_failure_encodes_without_responses(proto, library):
    model = PieceModel(proto)
    docs = pa.record_batch({"doc_id": [1], "text": ["lost and found"]})
    (block,) = index_blocks([docs], model, block_bytes=1000)
    block_without_responses = block.append_column("answers", pa.array([[]]))
    response_router = ShuffleRouter(1, block="int64", place="int64")
    ((_, ids),) = assemble_ids(
        [block_without_responses], model, response_router, begin_and_end=True
    )
    assert ids.to_pylist() == [library.encode("lost and found")]


def test_respects_model_whitespace_normalization(spark, proto, tmp_path):
    normalizing_proto = proto + b"\x1a\x02\x20\x01"
    (tmp_path / "folding.model").write_bytes(normalizing_proto)
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    encoded = PieceCodec(spark, tmp_path / "folding.model").encode(
        docs, begin_and_end=False
    )
    expected = SentencePieceProcessor(model_proto=normalizing_proto).encode(
        [t or "" for t in EDGE_CASE_TEXTS]
    )
    assert collect_sorted_tuples(encoded) == list(enumerate(expected))


def test_rejects_model_with_pieces_crossing_word_boundaries(proto):
    piece = "of▁the".encode()
    with pytest.raises(ValueError, match="cross"):
        PieceModel(proto + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, codec, library):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(None, "hi"), (1, "hi"), (1, "hi"), (1, None)]), "ids"
    )
    expected_ids = library.encode("hi")
    assert sorted(collect_sorted_tuples(codec.encode(docs)), key=str) == sorted(
        [(None, expected_ids), (1, expected_ids), (1, expected_ids), (1, [1, 2])],
        key=str,
    )


def test_handles_empty_and_null_input(spark, codec):
    assert collect_sorted_tuples(codec.encode(make_documents_df(spark, []))) == []
    blank_docs = make_documents_df(spark, [(1, None), (2, "")])
    assert collect_sorted_tuples(codec.encode(blank_docs)) == [(1, [1, 2]), (2, [1, 2])]
    ids_df = table(spark, "ids array<int>", [(None,), ([],)])
    assert collect_sorted_tuples(ids_df.select(codec.decode("ids"))) == [(None,), ("",)]


def test_query_matches_sentencepiece(spark, library, medium_data):
    expected = []
    for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        contents = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(c).hexdigest() for c in contents))
        )
    assert collect_sorted_tuples(piece_round_trip(spark, medium_data)) == sorted(
        expected
    )
