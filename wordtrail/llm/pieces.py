"""SentencePiece encoding with chunk deduplication, and decoding.

No piece crosses a word-start marker, so a text's token IDs are the concatenated IDs of its
marker-prefixed words, or *chunks*. Texts are stored in dictionary-encoded blocks, as indices into
each block's list of distinct chunks. Spark shuffles those lists by chunk, so that each distinct
chunk in the corpus is tokenized exactly once, and joins the IDs back to the blocks by index. Even
the most frequent word is shuffled only once per block.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtrail.kernels import broadcast
from wordtrail.llm.kernels import chunks
from wordtrail.llm.kernels.parcels import ShuffleRouter
from wordtrail.llm.shares import (
    PARCEL_SCHEMA,
    shuffle_to_destinations,
    compute_partition_count,
    shuffle_by_address,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20
BLOCK_BYTES = 16 * 2**20

BLOCK_SCHEMA = "block long, doc_ids array<long>, counts binary, places binary, chunks array<binary>"


class PieceCodec:
    """A tokenizer that exactly matches the sentencepiece library for a given model file.

    The file is read on the driver, by default from the directory in the ``TOKENIZER_DIR``
    environment variable. Models whose pieces cross word boundaries are rejected.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | Path | None = None
    ) -> None:
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if path.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a SentencePiece model.")
        model = chunks.PieceModel(path.read_bytes())
        self._has_marks = min(model.begin, model.end) >= 0
        self._model = broadcast(spark, model)

    def encode(
        self,
        docs: DataFrame,
        begin_and_end: bool = True,
        as_bytes: bool = False,
        with_decoded: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Tokenize each row and return ``doc_id`` and ``ids``. Other columns are dropped.

        Token IDs are an array or, with ``as_bytes``, packed little-endian 32-bit integers for
        training. ``with_decoded`` adds the decoded text, which is cheaper than :meth:`decode`.

        A null or empty text gets only the BOS and EOS tokens, and long texts are never truncated.
        Null document IDs and duplicate rows are preserved. Empty input returns no rows.
        """
        if begin_and_end and not self._has_marks:
            raise ValueError("The model has no begin or no end id.")
        model = self._model
        blocks, response_route = self._answered_blocks(docs, block_bytes)

        def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, ids in chunks.assemble_ids(
                batches, model.value, response_route, begin_and_end
            ):
                encoded = {
                    "doc_id": doc_ids,
                    "ids": chunks.serialize_ids(ids) if as_bytes else ids,
                }
                decoded = {"decoded": model.value.decode(ids)} if with_decoded else {}
                yield pa.record_batch(encoded | decoded)

        columns = ["doc_id long", "ids binary" if as_bytes else "ids array<int>"]
        columns += ["decoded string"] if with_decoded else []
        return blocks.mapInArrow(assemble, ", ".join(columns))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. An empty array returns an empty string, and null returns null."""
        model = self._model

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return model.value.decode(ids)

        return decode(ids)

    def _answered_blocks(
        self, docs: DataFrame, block_bytes: int
    ) -> tuple[DataFrame, ShuffleRouter]:
        """Return the blocks with their chunks' token IDs in ``answers``, and the response route."""
        model = self._model
        num_partitions = compute_partition_count(
            docs, F.octet_length("text"), block_bytes
        )
        request_route = ShuffleRouter(
            num_partitions // 2 + 1, block="int64", place="int64", chunk="string"
        )
        # Addresses are derived from block IDs, so use twice as many to keep collisions rare.
        response_route = ShuffleRouter(
            2 * num_partitions, block="int64", place="int64", ids=pa.list_(pa.int32())
        )

        def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return chunks.index_blocks(batches, model.value, block_bytes)

        def tokenize_chunks(
            payloads: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return chunks.send_ids_to_blocks(
                payloads, model.value, request_route, response_route
            )

        texts = docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        address = F.pmod("block", response_route.destinations).cast("int")
        blocks = texts.mapInArrow(index_blocks, BLOCK_SCHEMA).withColumn(
            "address", address
        )
        # The requests and the join reuse this shuffle, so the blocks are written only once.
        blocks = shuffle_by_address(blocks, response_route)
        requests = blocks.mapInArrow(
            partial(chunks.deal_chunks, route=request_route), PARCEL_SCHEMA
        )
        responses = shuffle_to_destinations(requests, request_route).applyInArrow(
            tokenize_chunks, PARCEL_SCHEMA
        )
        grouped_responses = shuffle_to_destinations(responses, response_route).agg(
            F.collect_list("parcel").alias("answers")
        )
        joined = blocks.join(grouped_responses, "address", "left")
        return (
            joined.withColumn("answers", F.coalesce("answers", F.array())),
            response_route,
        )
