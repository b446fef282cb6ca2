"""Serialization and parsing of WARC 1.1 records and Zstandard-compressed WARC files.

A file starts with a skippable frame containing a compression dictionary, which may itself be
compressed. Each record is stored as a separate frame, which allows random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers, header names and delimiters defined by the format.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_FRAME_HEAD, _FRAME_HEAD_BYTES = "<II", 8
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 1 << 20
_SAMPLE_BYTES = 8 << 10
_READ_BYTES = 4 << 10


class WarcError(ValueError):
    """Raised when a WARC file or record is malformed."""


class Record(NamedTuple):
    """A validated record. Header names are lowercase; `http` is empty for non-HTTP records."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the given headers."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in (headers | computed).items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(frame: bytes) -> Record:
    """Parse a frame as exactly one complete record, validating its lengths and digests."""
    head, _, rest = frame.partition(_BLANK_LINE)
    version, headers = _parse_head(head)
    if version not in _VERSIONS:
        raise WarcError("the frame doesn't start with a WARC version")
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcError(f"the header {name} is missing")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or len(block) != content_length(headers):
        raise WarcError("Content-Length isn't the length of the block")
    _check_digest(headers, "warc-block-digest", block)
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_head(http_head)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def write_frames(file: BinaryIO, records: Iterable[bytes]) -> int:
    """Write records using a dictionary trained on the leading ones, and return the record count."""
    records = iter(records)
    training_records = []
    buffered_bytes = 0
    while buffered_bytes < _TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        buffered_bytes += len(record)
    dictionary = _train_dictionary(
        [record[:_SAMPLE_BYTES] for record in training_records]
    )
    if dictionary:
        compressed = zstandard.compress(dictionary.as_bytes())
        file.write(
            struct.pack(_FRAME_HEAD, _DICTIONARY_FRAME_MAGIC, len(compressed))
            + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(training_records, records), 1):
        file.write(compressor.compress(record))
    return count


class FrameReader:
    """Decompresses a file one frame at a time. `offset` is the start of the most recent frame."""

    def __init__(self, file: BinaryIO, max_bytes: int) -> None:
        self._file, self._max_bytes = file, max_bytes
        self._unread, self._fetched = b"", 0
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while self._fill(_FRAME_HEAD_BYTES):
                self.offset = self._fetched - len(self._unread)
                magic, size = struct.unpack_from(_FRAME_HEAD, self._unread)
                if magic not in _SKIPPABLE_FRAME_MAGICS:
                    yield self._decode(decompressor)
                elif magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(
                        self._dictionary(self._skip(size))
                    )
                else:
                    self._skip(size)
        except (zstandard.ZstdError, struct.error) as error:
            raise WarcError(f"the frame is damaged: {error}") from error

    def _fill(self, size: int) -> int:
        """Read until at least `size` bytes are buffered or EOF, and return the buffer length."""
        while len(self._unread) < size and (
            chunk := self._file.read(max(size, _READ_BYTES))
        ):
            self._unread += chunk
            self._fetched += len(chunk)
        return len(self._unread)

    def _skip(self, size: int) -> bytes:
        end = _FRAME_HEAD_BYTES + self._checked(size)
        if self._fill(end) < end:
            raise WarcError("the file ends inside a frame")
        content, self._unread = self._unread[_FRAME_HEAD_BYTES:end], self._unread[end:]
        return content

    def _dictionary(self, content: bytes) -> zstandard.ZstdCompressionDict:
        if content.startswith(zstandard.FRAME_HEADER):
            content = (
                zstandard.ZstdDecompressor()
                .stream_reader(content)
                .read(self._max_bytes)
            )
        return zstandard.ZstdCompressionDict(content)

    def _decode(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not self._fill(1):
                raise WarcError("the file ends inside a frame")
            content += decoder.decompress(self._unread[:_READ_BYTES])
            self._unread = decoder.unused_data + self._unread[_READ_BYTES:]
            self._checked(len(content))
        return bytes(content)

    def _checked(self, size: int) -> int:
        if size > self._max_bytes:
            raise WarcError(f"the frame holds more than {self._max_bytes} bytes")
        return size


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary, or return None if there is too little data (dictionaries are optional)."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8, f=18)
    except zstandard.ZstdError:
        return None


def _parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace"))
    start_line, *header_lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    return start_line, {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise WarcError(f"{name} doesn't match the content")
