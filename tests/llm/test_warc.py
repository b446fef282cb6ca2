import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from noteloom.llm.warc import build_page_index, read_archives, write_archives
from noteloom.llm.warc_format import FrameReader, WarcError, parse_record, write_frames
from tests.llm.support import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(body: bytes) -> bytes:
    """Build a synthetic WARC record that mimics third-party crawler output."""
    block = b"HTTP/1.0 200 OK\r\n\r\n" + body
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\n"
        "WARC-Date: 2024-05-01T12:00:00Z\r\nWARC-Target-URI: http://a.test/\r\n"
        "Content-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha1:{digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def records() -> list[bytes]:
    rng = random.Random(15)
    return [
        make_warc_record(words(rng, rng.choice([5, 100, 3000])).encode())
        for _ in range(200)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    delimiter_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_html = words(random.Random(16), 400_000)
    cases = [
        (1, "http://a.test/", delimiter_html, "revisit", "3"),
        *[(3, "http://b.test/", delimiter_html, "response", None)] * 2,
        (None, "http://c.test/", delimiter_html, "revisit", "3"),
        (4, None, None, "revisit", "5"),
        (5, "http://d.test/ x\r\nContent-Length: 0", "", "response", None),
        (6, "", long_html, "response", None),
    ]
    output_dir = str(tmp_path / "with space%20")
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [case[:3] for case in cases])
    )
    assert sum(
        row.records for row in write_archives(pages_df, output_dir, NOON).collect()
    ) == len(cases)

    records_df = read_archives(spark, output_dir)
    expected = [
        (
            page_id and str(page_id),
            len((html or "").encode()),
            digest((html or "").encode()),
            record_type,
            refers_to,
        )
        for page_id, _, html, record_type, refers_to in cases
    ]
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_sorted_tuples(build_page_index(records_df), *columns) == sort_rows(
        expected
    )
    assert {
        r.url: r.payload.decode()
        for r in records_df.filter("payload IS NOT NULL").collect()
    } == {
        "http://b.test/": delimiter_html,
        "http://d.test/%20x%0D%0AContent-Length:%200": "",
        "about:blank": long_html,
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, NOON)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")],
    )
    write_archives(pages_df, str(tmp_path), NOON, min_revisit_bytes=3)
    index_df = build_page_index(read_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        index_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [("3", "4")]


def test_file_starts_with_dictionary_and_supports_random_access(records):
    buffer = io.BytesIO()
    write_frames(buffer, records)
    data = buffer.getvalue()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    reader = FrameReader(io.BytesIO(data), 1 << 20)
    offsets = [reader.offset for _ in reader]
    assert [
        zstandard.ZstdDecompressor(dictionary).decompress(data[offset:])
        for offset in offsets
    ] == records


def test_reads_uncompressed_dictionary_and_skips_extension_frames(records):
    dictionary = zstandard.train_dictionary(4096, records, k=200, d=8)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    data = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    data += extension_frame.join(map(compressor.compress, records))
    assert list(FrameReader(io.BytesIO(data), 1 << 20)) == records
    with pytest.raises(WarcError, match="more than 5000 bytes"):
        list(FrameReader(io.BytesIO(data), 5000))


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.0", b"WARC/9.0", "version"),
        (b"WARC-Date", b"Other", "warc-date is missing"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri is missing"),
        (b"Length: 23", b"Length: 22", "Content-Length"),
        (b"Length: 23", b"Length: x", "Content-Length"),
        (b"body\r\n\r\n", b"body", "Content-Length"),
        (
            b"body\r\n\r\n",
            b"body\r\n\r\n" + make_warc_record(b"second"),
            "Content-Length",
        ),
        (b"body", b"bode", "payload-digest"),
    ],
)
def test_rejects_corrupt_records(old, new, fault):
    assert parse_record(make_warc_record(b"body")).payload == b"body"
    with pytest.raises(WarcError, match=fault):
        parse_record(make_warc_record(b"body").replace(old, new))


def test_corrupt_records_raise_in_strict_mode_and_yield_error_rows_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.compress(make_warc_record(b"body"))
    invalid_frame = zstandard.compress(b"no record")
    (tmp_path / "cut.warc.zst").write_bytes(
        invalid_frame + valid_frame + valid_frame[:-9]
    )
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(row.offset, row.payload, row.error) for row in rows] == [
        (0, None, "the frame doesn't start with a WARC version"),
        (len(invalid_frame), b"body", None),
        (len(invalid_frame + valid_frame), None, "the file ends inside a frame"),
    ]
    with pytest.raises(Exception, match="cut.warc.zst at byte 0"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    output_dir = str(tmp_path / "new")
    assert (
        write_archives(table(spark, PAGE_SCHEMA, []), output_dir, NOON).collect() == []
    )
    assert build_page_index(read_archives(spark, output_dir)).collect() == []
