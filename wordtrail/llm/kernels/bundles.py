"""Read and write bundles of WARC 1.1 records in the Zstandard seekable format."""

import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs

from wordtrail.kernels.arrays import slice_texts_by_bytes

# The seek table is a skippable frame: a header, one (compressed size, decompressed size) entry per
# frame, and a footer.
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
HEADER, ENTRY, FOOTER = "<II", "<II", "<IBI"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "page_id": "int64",
        "bundle": "string",
        "frame": "int64",
        "offset": "int64",
        "length": "int64",
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "payload_digest": "string",
        "response_id": "string",
        "payload": "binary",
    }
)


def write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages into uniquely named bundles and yield their index entries."""
    filesystem, folder = _resolve_filesystem(folder)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = _iter_frames(batches, date, frame_bytes)
    records = next(frames, None)
    while records:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{folder}/{filename}", compression=None
        ) as bundle:
            warcinfo = _build_warcinfo_record(filename, date)
            frame_sizes = [(bundle.write(compressor.compress(warcinfo)), len(warcinfo))]
            while records and (len(frame_sizes) == 1 or bundle.tell() < bundle_bytes):
                record_ids, page_ids, contents = zip(*records)
                lengths = [len(content) for content in contents]
                *offsets, total_bytes = accumulate(lengths, initial=0)
                location_columns = (
                    [filename] * len(records),
                    [len(frame_sizes)] * len(records),
                    offsets,
                    lengths,
                )
                frame_sizes.append(
                    (bundle.write(compressor.compress(b"".join(contents))), total_bytes)
                )
                yield pa.record_batch(
                    [record_ids, page_ids, *location_columns], schema=INDEX_SCHEMA
                )
                records = next(frames, None)
            bundle.write(_build_seek_table(frame_sizes))


def read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the records for sorted index entries, reading only the frames that contain them."""
    filesystem, folder = _resolve_filesystem(folder)
    decompressor = zstandard.ZstdDecompressor()
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{folder}/{filename}") as bundle:
            offsets = _read_frame_offsets(bundle, filename)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                compressed = bundle.read_at(
                    offsets[frame + 1] - offsets[frame], offsets[frame]
                )
                content = decompressor.decompress(compressed)
                records = (
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, records)), RECORD_SCHEMA
                )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _iter_frames(
    batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[list]:
    """Yield lists of ``(record_id, page_id, record)``, each with about ``frame_bytes`` of HTML."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["html"], frame_bytes):
            if pages := batch[row_slice].to_pylist():
                yield [_build_page_record(date=date, **page) for page in pages]


def _build_seek_table(frame_sizes: list[tuple[int, int]]) -> bytes:
    table = b"".join(struct.pack(ENTRY, *entry) for entry in frame_sizes)
    table += struct.pack(FOOTER, len(frame_sizes), 0, FOOTER_MAGIC)
    return struct.pack(HEADER, TABLE_MAGIC, len(table)) + table


def _read_frame_offsets(bundle: pa.NativeFile, filename: str) -> list[int]:
    """Return each frame's start offset and the last frame's end offset, using the seek table."""
    footer_offset = bundle.size() - struct.calcsize(FOOTER)
    n_frames, _, magic = struct.unpack(
        FOOTER, bundle.read_at(struct.calcsize(FOOTER), footer_offset)
    )
    if magic != FOOTER_MAGIC:
        raise ValueError(f"{filename} does not end in a seek table.")
    entries_size = n_frames * struct.calcsize(ENTRY)
    entries = struct.iter_unpack(
        ENTRY, bundle.read_at(entries_size, footer_offset - entries_size)
    )
    return list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )


def _compute_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _make_record_id(*key_parts: object) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn


def _build_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
    } | fields
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: wordtrail\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", _make_record_id(filename), date, fields, block)


def _build_page_record(
    page_id: int | None, url: str | None, html: bytes, revisits: int | None, date: str
) -> tuple[str, int | None, bytes]:
    digest = _compute_digest(html)
    fields = {
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    record_type = "response"
    record_id = _make_record_id(page_id, digest)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d" % len(html) + BLANK_LINE
    if revisits is None:
        block += html
    else:
        record_type = "revisit"
        original_id = _make_record_id(revisits, digest)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id}>",
        }
    return (
        record_id,
        page_id,
        _build_record(record_type, record_id, date, fields, block),
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"]
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(BLANK_LINE)[2]
        if _compute_digest(payload) != digest:
            raise ValueError(f"The payload of {record_id} does not have its digest.")
    return {
        "record_id": record_id.strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "response_id": fields.get("WARC-Refers-To", record_id).strip("<>"),
        "payload": payload,
    }
