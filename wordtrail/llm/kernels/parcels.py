"""Pack the many small values shuffled from one task to another into a single row.

A shuffled Spark row costs tens of bytes, several times the size of a word. A *payload* holds all
the values that a task sends to one address, in a compressed columnar format.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard

from wordtrail.kernels.arrays import slice_by_size, to_list_array
from wordtrail.llm.kernels.words import release_memory, bytes_to_texts, texts_to_bytes

COMPRESSION_LEVEL = 1
FAN_OUT = 4096
SHUFFLE_PAYLOAD_SCHEMA = pa.schema(
    {"address": pa.int32(), "size": pa.int64(), "parcel": pa.list_(pa.binary())}
)


class ShuffleRouter:
    """Route rows with the given columns to destinations numbered from 0.

    With millions of destinations, a task would have one row for each and nothing to batch, so each
    task sends to at most ``FAN_OUT`` addresses. Above that limit, rows first go to intermediate
    tasks that repack them for a range of destinations. Two hops cover 16 million destinations.
    """

    def __init__(self, destinations: int, **columns: pa.DataType | str) -> None:
        self.schema = pa.schema({"to": "int64"} | columns)
        self.destinations = destinations
        n_hops = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= destinations)
        n_ranges = next(
            n_ranges for n_ranges in count(1) if n_ranges**n_hops >= destinations
        )
        self.widths = [n_ranges**hop for hop in reversed(range(n_hops))]
        self.addresses = n_ranges**n_hops

    def send(
        self, sender_id: int, rows: Mapping | pa.Table, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack rows into payloads, routed by the destination in their ``to`` column.

        ``sender_id`` spreads senders across the tasks of a range and must be stable across retries.
        """
        table = pa.table([rows[name] for name in self.schema.names], schema=self.schema)
        width = self.widths[hop]
        range_ids = (np.asarray(rows["to"]) // width).astype(
            np.min_scalar_type(self.addresses)
        )
        order = np.argsort(range_ids, kind="stable")
        payloads = []
        for indices in filter(
            len, np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1)
        ):
            columns = (
                column.combine_chunks() for column in table.take(indices).columns
            )
            blobs = [blob for column in columns for blob in pack_column(column)]
            address = int(range_ids[indices[0]]) * width + sender_id % width
            payloads.append({"address": address, "size": len(indices), "parcel": blobs})
        return pa.RecordBatch.from_pylist(payloads, SHUFFLE_PAYLOAD_SCHEMA)

    def receive(self, payloads: Iterable[pa.ListScalar]) -> pa.Table:
        """Unpack payloads into a single table."""
        release_memory()
        batches = []
        for payload in payloads:
            blobs = iter(payload.as_py())
            columns = [unpack_column(blobs, field.type) for field in self.schema]
            batches.append(pa.record_batch(columns, schema=self.schema))
        return pa.Table.from_batches(batches, self.schema).combine_chunks()

    def receive_in_parts(
        self, batches: Iterable[pa.RecordBatch], target_rows: int
    ) -> Iterator[pa.Table]:
        """Unpack a stream of payloads into tables of about ``target_rows`` rows each."""
        for batch in batches:
            for rows in slice_by_size(np.asarray(batch["size"]), target_rows):
                yield self.receive(batch["parcel"][rows])


def pack(values: np.ndarray | pa.Array) -> bytes:
    """Serialize integers as compressed byte planes, delta-encoding them if sorted ascending."""
    values = np.asarray(values).astype("<i8")
    is_sorted = bool((values[1:] >= values[:-1]).all())
    if is_sorted:
        values[1:] -= values[:-1]
    width = (int(values.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([is_sorted, width]) + zstandard.compress(
        planes.tobytes(), COMPRESSION_LEVEL
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of :func:`pack` as signed 64-bit integers."""
    is_sorted, width = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    padded = np.zeros((planes.shape[1], 8), np.uint8)
    padded[:, :width] = planes.T
    values = padded.view("<i8").ravel()
    return np.cumsum(values) if is_sorted else values


def pack_column(column: pa.Array) -> list[bytes]:
    """Serialize a non-null column of integers, strings or integer lists as one or two blobs."""
    if pa.types.is_string(column.type):
        data, offsets = texts_to_bytes(column)
        return [pack(offsets), zstandard.compress(data.tobytes(), COMPRESSION_LEVEL)]
    if pa.types.is_list(column.type):
        return [pack(column.value_lengths()), pack(column.flatten())]
    return [pack(column)]


def unpack_column(blobs: Iterator[bytes], data_type: pa.DataType) -> pa.Array:
    """Deserialize the output of :func:`pack_column`, consuming only this column's blobs."""
    values = unpack(next(blobs))
    if pa.types.is_string(data_type):
        return bytes_to_texts(
            np.frombuffer(zstandard.decompress(next(blobs)), np.uint8), values
        )
    if pa.types.is_list(data_type):
        return to_list_array(unpack_column(blobs, data_type.value_type), values)
    return pa.array(values, data_type)
