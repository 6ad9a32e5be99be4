"""Parse a single WARC file (ISO 28500), skipping over corrupt data.

A record must pass every check: gzip checksum, version line, required fields, length, trailing
blank lines and digest. After a failure, the reader scans for the next valid gzip member or record
and reports the skipped bytes as a corrupt range.

A corrupt gzip member may contain many records, for example when a whole file was compressed as one
member. It is also reported as a corrupt range, but each of its records is recovered if its digest
matches and another record starts immediately after it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

from tallyhouse.llm.members import CompressedReader

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
START_BYTES = len(VERSION_LINES[0])
FIELD_LINE = re.compile(rb"([!-9;-~]+):(.*)\r\n")
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
READ_BYTES = 8192
# Decompress corrupt members in small reads to minimize the data lost just before the corruption.
RECOVERY_READ_BYTES = 256


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


@dataclass(frozen=True)
class Record:
    """A valid record with lowercase field names. If gzipped, offset and length are its member's."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes
    digest_checked: bool


@dataclass(frozen=True)
class CorruptRange:
    """A byte range that failed validation, with the reason for the first failure."""

    offset: int
    length: int
    reason: str


class TolerantWarcReader:
    """Reads a seekable WARC stream, uncompressed or gzipped, one record at a time."""

    def __init__(
        self, stream: BinaryIO, max_record_bytes: int, in_member: bool = False
    ) -> None:
        self._stream = stream
        self._size = stream.seek(0, io.SEEK_END)
        self._limit = max_record_bytes
        self._in_member = in_member
        self._compressed = CompressedReader(stream, self._size, READ_BYTES)

    def __iter__(self) -> Iterator[Record | CorruptRange]:
        offset, corrupt_range = 0, None
        while offset < self._size:
            try:
                items, end = self._read_at(offset)
            except CorruptRecordError as error:
                corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
                offset = self._next_possible_start(offset + 1)
                continue
            if corrupt_range:
                yield from self._close(corrupt_range, offset)
            yield from items
            offset, corrupt_range = end, None
        if corrupt_range:
            yield from self._close(corrupt_range, self._size)

    def proven_records(self) -> Iterator[Record]:
        """Yield records that have a verified digest and are directly followed by a version line."""
        for item in self:
            if isinstance(item, Record) and item.digest_checked:
                if (
                    self._bytes_at(item.offset + item.length, START_BYTES)
                    in VERSION_LINES
                ):
                    yield item

    def _close(
        self, corrupt_range: CorruptRange, end: int
    ) -> Iterator[Record | CorruptRange]:
        """Yield records recovered from gzip members in a corrupt range, then the range itself."""
        recovery_reader = CompressedReader(self._stream, end, RECOVERY_READ_BYTES)
        offset = corrupt_range.offset
        while offset < end and not self._in_member:
            if self._bytes_at(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
                content = recovery_reader.member_at(offset, self._limit).content
                for record in TolerantWarcReader(
                    content, self._limit, in_member=True
                ).proven_records():
                    yield replace(
                        record,
                        offset=corrupt_range.offset,
                        length=end - corrupt_range.offset,
                    )
            offset = self._next_possible_start(offset + 1)
        yield replace(corrupt_range, length=end - corrupt_range.offset)

    def _bytes_at(self, offset: int, count: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(count)

    def _next_possible_start(self, offset: int) -> int:
        for start in range(offset, self._size, READ_BYTES):
            if match := RECORD_START_PATTERN.search(
                self._bytes_at(start, READ_BYTES + START_BYTES)
            ):
                return start + match.start()
        return self._size

    def _read_at(self, offset: int) -> tuple[Iterator[Record | CorruptRange], int]:
        """Read the record or gzip member at ``offset`` and return its items and end offset."""
        prefix = self._bytes_at(offset, START_BYTES)
        if prefix in VERSION_LINES:
            record = self._read_record(offset)
            return iter([record]), offset + record.length
        if self._in_member or not prefix.startswith(GZIP_MAGIC):
            raise CorruptRecordError("no record starts here")
        content, end, error = self._compressed.member_at(offset, self._limit)
        if error:
            raise CorruptRecordError(error)
        member_reader = TolerantWarcReader(content, self._limit, in_member=True)
        return (
            replace(item, offset=offset, length=end - offset) for item in member_reader
        ), end

    def _read_record(self, offset: int) -> Record:
        fields = self._read_fields(offset)
        if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
            raise CorruptRecordError("malformed length")
        start = self._stream.tell()
        length = int(fields["content-length"])
        end = start + length + len(BLANK_LINE)
        if end > self._size:
            raise CorruptRecordError("truncated record")
        if self._bytes_at(start + length, len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptRecordError("wrong length")
        if end - offset > self._limit:
            raise CorruptRecordError("oversized record")
        block = self._bytes_at(start, length)
        return Record(
            offset, end - offset, fields, *_parse_and_verify_block(fields, block)
        )

    def _read_fields(self, offset: int) -> dict[str, str]:
        """Parse the WARC header fields.

        Duplicate required fields are rejected, since they occur when a truncated header runs into
        the next record's header.
        """
        fields: dict[str, str] = {}
        name = None
        while (line := self._stream.readline(self._limit)) != b"\r\n":
            if self._stream.tell() - offset > self._limit:
                raise CorruptRecordError("oversized record")
            if name and line.startswith((b" ", b"\t")):
                fields[name] += " " + line.strip().decode(errors="replace")
                continue
            if not (match := FIELD_LINE.fullmatch(line)):
                raise CorruptRecordError("malformed header")
            name, value = match[1].decode().lower(), match[2].strip().decode(
                errors="replace"
            )
            if name in fields and name in REQUIRED_FIELDS:
                raise CorruptRecordError("malformed header")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        if not all(name in fields for name in REQUIRED_FIELDS):
            raise CorruptRecordError("missing header field")
        return fields


def _parse_and_verify_block(
    fields: dict[str, str], block: bytes
) -> tuple[bytes, bytes, bool]:
    """Return a block's HTTP headers, its payload and whether a digest was verified.

    The payload digest is only checked when there is no block digest. It is skipped for chunked
    transfers, where crawlers compute it inconsistently, and for revisit records, where it refers
    to another record.
    """
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    if "warc-block-digest" in fields:
        return http_head, payload, _check_digest(fields["warc-block-digest"], block)
    if fields["warc-type"] == "revisit" or b"transfer-encoding" in http_head.lower():
        return http_head, payload, False
    return (
        http_head,
        payload,
        _check_digest(fields.get("warc-payload-digest", ""), payload),
    )


def _check_digest(expected: str, content: bytes) -> bool:
    """Verify a hex or base32 digest, returning False if its algorithm is unsupported.

    Raises ``CorruptRecordError`` on a mismatch.
    """
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        base32_value = value.upper().rstrip("=").encode()
        if value != actual.hex() and base32_value != base64.b32encode(actual).rstrip(
            b"="
        ):
            raise CorruptRecordError("digest mismatch")
    return algorithm in DIGEST_ALGORITHMS
