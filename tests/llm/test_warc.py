import random
import struct
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import parse_utc, collect_dicts, collect_sorted_tuples
from wordtrail.llm.queries import warc_round_trip
from wordtrail.llm.warc import WebArchive, resolve_revisits

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics the boundary between two WARC records.
NESTED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


@pytest.fixture
def write(spark, tmp_path):
    def write_archive(rows: list[tuple], **options) -> WebArchive:
        archive = WebArchive(spark, str(tmp_path / "an archive é"))
        pages = add_conflicting_columns(
            table(spark, PAGE_SCHEMA, rows, parts=2), "revisits"
        )
        archive.write(pages, parse_utc("2024-03-01T12:00:00"), **options)
        return archive

    return write_archive


@pytest.fixture
def pages() -> list[tuple]:
    rng = random.Random(1)
    return [(i, f"https://example.org/{i}", generate_text(rng, 200)) for i in range(60)]


def test_payloads_round_trip_byte_for_byte(write):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        NESTED_WARC_RECORD,
        generate_text(random.Random(2), 600_000),
    ]
    archive = write([(i, "https://example.org/", text) for i, text in enumerate(texts)])
    resolved = resolve_revisits(archive.read(), payload=F.col("payload"))
    expected = [(i, (text or "").encode()) for i, text in enumerate(texts)]
    assert collect_sorted_tuples(resolved, "page_id", "payload") == expected


def test_bundles_are_valid_zstandard_with_seek_table(write, pages, tmp_path):
    index = collect_dicts(write(pages, frame_bytes=4000, bundle_bytes=6000).index())
    files = list(tmp_path.glob("*/bundles/*.warc.zst"))
    assert len(files) > 2 and {file.name for file in files} == {
        row["bundle"] for row in index
    }
    for file in files:
        data = file.read_bytes()
        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        assert (descriptor, magic) == (0, 0x8F92EAB1)
        frames, offset = [], 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * num_frames : -9]
        ):
            frames.append(zstandard.decompress(data[offset : offset + compressed_size]))
            offset += compressed_size
            assert len(frames[-1]) == decompressed_size
        assert struct.unpack_from("<II", data, offset) == (
            0x184D2A5E,
            8 * num_frames + 9,
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(frames) and b"WARC-Type: warcinfo" in frames[0]
        for row in (row for row in index if row["bundle"] == file.name):
            record = frames[row["frame"]][row["offset"] :][: row["length"]]
            header, _, block = record.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{row['record_id']}>".encode() in header
            assert b"WARC-Date: 2024-03-01T12:00:00Z" in header
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_indexed_read_skips_unrelated_frames(write, pages, tmp_path):
    archive = write(pages, frame_bytes=4000)
    # Simulate corruption by flipping a byte in the middle of each bundle.
    for file in tmp_path.glob("*/bundles/*.warc.zst"):
        data = bytearray(file.read_bytes())
        data[len(data) // 2] ^= 0xFF
        file.write_bytes(data)
    intact_records = collect_dicts(
        archive.read(archive.index().filter("frame = 1 and offset > 0"))
    )
    assert intact_records and all(
        row["payload"].decode() == pages[row["page_id"]][2] for row in intact_records
    )
    with pytest.raises(PySparkException):
        archive.read().count()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(write):
    archive = write(
        [(i, "u", html) for i, html in enumerate("ééee")], min_revisit_bytes=2
    )
    record_types = [
        record_type
        for _, record_type in collect_sorted_tuples(
            archive.read(), "page_id", "record_type"
        )
    ]
    assert record_types == ["revisit", "response", "response", "response"]


def test_handles_null_ids_duplicate_rows_and_unsafe_urls(write):
    # The CRLF in the last URL simulates a header injection attempt.
    rows = [
        (None, None, "a"),
        (1, "", "a"),
        (1, "", "a"),
        (None, "x y\r\nPage-ID: 9", "b"),
    ]
    assert collect_sorted_tuples(
        write(rows).read(), "page_id", "url", "record_type"
    ) == [
        (None, "about:blank", "revisit"),
        (None, "x%20y%0D%0APage-ID:%209", "response"),
        (1, "about:blank", "response"),
        (1, "about:blank", "response"),
    ]


def test_empty_archive_ignores_orphaned_bundles_and_rejects_overwrite(write, tmp_path):
    archive = write([])
    (next(tmp_path.glob("*/bundles")) / "of-a-lost-task.warc.zst").write_bytes(
        b"cut off"
    )
    assert archive.read().count() == 0
    with pytest.raises(FileExistsError):
        write([])


def test_query_returns_metadata_for_every_page(spark, medium_data, tmp_path):
    rows = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    duplicate_html = [
        None,
        "",
        *(row["html"] for row in rows[:5]),
        *[rows[9]["html"]] * 100,
    ]
    rows += [
        {"page_id": (-1) ** i * (10**6 + i), "html": html}
        for i, html in enumerate(duplicate_html)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "pages.parquet")

    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = []
    for page_id, payload in sorted(payloads.items()):
        revisit_fields = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *revisit_fields,
            )
        )
    assert collect_sorted_tuples(warc_round_trip(spark, str(tmp_path))) == expected
