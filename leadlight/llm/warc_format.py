"""Low-level WARC (ISO 28500) support: serialize a record and recover the records in a file."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_BYTES = (2**11, 2**24)
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A valid record and its byte range in the file."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A skipped byte range and the first validation failure within it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the content length and block digest."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(
    file: pa.NativeFile, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped archive, and the gaps between them.

    After a validation failure, scanning resumes at the next byte to find a valid gzip member or
    version line, so a bad length cannot cause later records to be skipped. Records and gaps cover
    the whole file. A record or member larger than `max_bytes` is reported as a `too_large` gap.
    """
    return _recover_records(file, max_bytes, may_be_zipped=True)


def _recover_records(
    file: pa.NativeFile, max_bytes: int, may_be_zipped: bool
) -> Iterator[Record | Gap]:
    offset, gap = 0, None
    while offset < file.size():
        try:
            if may_be_zipped and file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC:
                content, end = _inflate_member(file, offset, max_bytes)
                entries = _recover_records(
                    pa.BufferReader(content), max_bytes, may_be_zipped=False
                )
            else:
                entries = [_read_record(file, offset, max_bytes)]
                end = entries[0].end
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, file.size(), str(error))
            offset = _find_next_record_start(file, offset + 1)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from (entry._replace(start=offset, end=end) for entry in entries)
        offset, gap = end, None
    if gap:
        yield gap


def _find_next_record_start(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), _READ_BYTES):
        # Overlap reads so a start marker that spans a read boundary is not missed.
        if match := _RECORD_START.search(file.read_at(_READ_BYTES + 16, start)):
            return start + match.start()
    return file.size()


def _inflate_member(
    file: pa.NativeFile, start: int, max_bytes: int
) -> tuple[bytearray, int]:
    """Return a gzip member's content and end offset. zlib verifies its checksum and length."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    for offset in range(start, file.size(), _READ_BYTES):
        compressed = file.read_at(_READ_BYTES, offset)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("too_large")
        if decompressor.eof:
            return content, offset + len(compressed) - len(decompressor.unused_data)
    raise _CorruptRecordError("truncated")


def _read_record(file: pa.NativeFile, start: int, max_bytes: int) -> Record:
    fields, block_start = _read_header(file, start)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_length")
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > file.size():
        raise _CorruptRecordError("truncated")
    if file.read_at(len(_BLANK_LINE), block_start + length) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    if length > max_bytes:
        raise _CorruptRecordError("too_large")
    block = file.read_at(length, block_start)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif (
        fields["warc-type"] == "response"
        and b"transfer-encoding" not in http_header.lower()
    ):
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(start, end, fields, payload)


def _read_header(file: pa.NativeFile, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields, keyed by lowercase name, and the offset of the content block."""
    for n_bytes in _HEADER_BYTES:
        header, terminator, _ = file.read_at(n_bytes, start).partition(_BLANK_LINE)
        if not _VERSION_LINE.match(header):
            raise _CorruptRecordError("no_version_line")
        if terminator:
            break
    else:
        raise _CorruptRecordError("truncated")
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode("utf-8", "replace")).split("\r\n")[
        1:
    ]
    matches = [_FIELD.fullmatch(line) for line in lines]
    names = [match[1].lower() for match in matches if match]
    # A truncated header merges with the next one, which shows up as duplicate fields.
    if not all(matches) or any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("bad_header")
    values = (match[2].strip() for match in matches)
    return dict(zip(names, values)), start + len(header) + len(_BLANK_LINE)


def _check_digest(expected_digest: str, content: bytes) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise _CorruptRecordError("bad_digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
