"""Write web pages to Zstandard-compressed WARC archives and read them back, one file per task.

Files are streamed on the executors, so a folder must be a URI supported by Arrow's file systems
(`hdfs://`, `s3://`, `gs://`) or a path mounted on every node.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from noteloom.llm import warc_format
from noteloom.llm.groups import attach, with_group_values
from noteloom.llm.warc_format import FrameReader, WarcError
from noteloom.scaling.scratch import materialize
from noteloom.sources.folders import Folder

SUFFIX = ".warc.zst"
PAGE_HEADER = "WARC-Page-ID"
"""Extension header that holds the id of the record's source row."""

# WARC 1.1 profile for revisit records identified by an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new `folder`; return each file's `path` and `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record, and the rest become revisit records that reference it and have no
    payload. Null ids sort lowest, and rows tied for the largest id are all written as responses.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. A null or empty URL is
    written as `about:blank`, and whitespace and control characters in URLs are percent-encoded.
    Other columns are ignored, and empty input leaves the folder empty. Each file is renamed into
    place only once complete, and a retried task overwrites its own output.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.file_system.mkdirs(output_dir.location)

    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    url = F.coalesce(
        F.nullif(F.col(url_col).cast("string"), F.lit("")), F.lit("about:blank")
    )
    hashed_pages = pages.select(
        F.struct(F.col(id_col).alias("id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    page, latest = F.col("page"), F.col("latest")
    is_revisit = (F.length("payload") >= min_revisit_bytes) & ~page["id"].eqNullSafe(
        latest["id"]
    )
    write_partition = partial(
        _write_file,
        folder=output_dir.file_system.makeQualified(output_dir.location).toString(),
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    return materialize(
        with_group_values(hashed_pages, "content", spread_by="page", latest=F.max(page))
        .select(
            "page", "content", "payload", F.when(is_revisit, latest).alias("original")
        )
        .mapInArrow(write_partition, "path string, records long")
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Recursively read the `.warc.zst` files under `folder`, returning one row per record.

    Each row has `path`, `offset`, `record_type`, `record_id`, `url`, `payload` and `headers` (keyed
    by lowercase name). `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full
    payload. Revisit records have no payload, so these values come from their headers.

    Required headers, lengths, digests and frame checksums are validated. Invalid data fails the job
    if `strict`, and otherwise produces a row with `error` set. Reading continues after an invalid
    record, but a corrupt frame or one larger than `max_record_bytes` skips the rest of that file.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    read_partition = partial(_read_files, strict=strict, max_bytes=max_record_bytes)
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the response and revisit records by `page_id` (a string), dropping their payloads.

    `refers_to` is the page id of the response a revisit references, or null if that response is
    missing from the archives.
    """
    headers = F.col("headers")
    index = materialize(
        records.where(F.col("record_type").isin("response", "revisit"))
        .withColumn("page_id", headers[PAGE_HEADER.lower()])
        .withColumn("target", headers["warc-refers-to"])
        .drop("headers", "payload", "error")
    )
    responses = (
        index.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("target"))
        .agg(F.min("page_id").alias("refers_to"))
    )
    return attach(index, responses, "target", spread_by="offset").drop("target")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator:
    records = (
        _format_page_record(date, **row)
        for batch in batches
        for row in batch.to_pylist()
    )
    if first_record := next(records, None):
        file_name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        fs, root = _resolve_filesystem(folder)
        temp_path = f"{root}/_{uuid.uuid4().hex}.open"
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            count = warc_format.write_frames(file, chain([first_record], records))
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"path": [f"{folder}/{file_name}"], "records": [count]})


def _format_page_record(
    date: str, page: dict, content: str, payload: bytes, original: dict | None
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, content, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers[PAGE_HEADER] = _escape_header_value(str(page["id"]))
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(original, content, date)
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    return warc_format.format_record(
        headers, http_head if original else http_head + payload
    )


def _make_record_id(page: dict, content: str, date: str) -> str:
    capture_key = f"{page['id']} {page['url']} {content} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), value)


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, max_bytes: int
) -> Iterator:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row, size in _read_file(path, max_bytes):
            if strict and "error" in row:
                raise WarcError(f"{path} at byte {row['offset']}: {row['error']}")
            rows.append({"path": path, **row})
            buffered_bytes += size
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(uri: str, max_bytes: int) -> Iterator[tuple[dict, int]]:
    """Yield each record as a row, along with its approximate in-memory size in bytes."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, None, _BUFFER_BYTES) as file:
        reader = FrameReader(file, max_bytes)
        try:
            for frame in reader:
                yield {"offset": reader.offset, **_frame_to_row(frame)}, len(frame)
        except WarcError as error:
            yield {"offset": reader.offset, "error": str(error)}, 0


def _frame_to_row(frame: bytes) -> dict:
    try:
        headers, http_headers, payload = warc_format.parse_record(frame)
    except WarcError as error:
        return {"error": str(error)}
    if headers["warc-type"] == "revisit":
        match = re.fullmatch(
            "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
        )
        payload = None
        size = warc_format.content_length(http_headers)
        digest = match and match[1]
    else:
        size = len(payload)
        digest = warc_format.sha1_base32(payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
