"""Decompress a gzip member of any size into a seekable stream, using bounded memory.

A first pass validates the member and checkpoints the decompressor state at the start of each
block. Blocks are decompressed again from their checkpoints on demand.
"""

import io
import zlib
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from typing import Any, BinaryIO, NamedTuple

BLOCK_BYTES = 8 << 20
# Web pages compress about 5:1. A large member that exceeds this ratio is treated as a zip bomb.
MAX_COMPRESSION_RATIO = 100


class GzipMember(NamedTuple):
    """The recoverable ``content``, and the error that stopped decompression (``damage``), if any."""

    content: BinaryIO
    end: int
    damage: str | None


class InflateCheckpoint(NamedTuple):
    """The uncompressed offset, file offset and decompressor state at the start of a block."""

    start: int
    offset: int
    inflater: Any


@dataclass(frozen=True)
class CompressedReader:
    """Reads ``stream`` up to ``stop`` in chunks of ``read_bytes``. A corrupt chunk is lost entirely."""

    stream: BinaryIO
    stop: int
    read_bytes: int

    def member_at(self, offset: int, ratio_exempt_bytes: int) -> GzipMember:
        """Read the member at ``offset``, allowing any compression ratio up to ``ratio_exempt_bytes``."""
        inflater = zlib.decompressobj(wbits=31)
        checkpoints = []
        size, end, error = 0, offset, None
        while not (inflater.eof or error):
            checkpoints.append(InflateCheckpoint(size, end, inflater.copy()))
            block, end, error = self.block_at(end, inflater)
            size += len(block)
            if size > max(ratio_exempt_bytes, MAX_COMPRESSION_RATIO * (end - offset)):
                error = "oversized gzip member"
        if len(checkpoints) == 1:
            return GzipMember(io.BytesIO(block), end, error)
        return GzipMember(
            io.BufferedReader(BlockCache(self, checkpoints, size)), end, error
        )

    def block_at(self, offset: int, inflater: Any) -> tuple[bytes, int, str | None]:
        """Decompress about ``BLOCK_BYTES`` and return the data, the end offset and any error."""
        self.stream.seek(offset)
        block = io.BytesIO()
        while not inflater.eof and block.tell() < BLOCK_BYTES:
            if not (
                compressed := self.stream.read(min(self.read_bytes, self.stop - offset))
            ):
                return block.getvalue(), offset, "truncated gzip member"
            offset += len(compressed)
            try:
                block.write(inflater.decompress(compressed))
            except zlib.error:
                return block.getvalue(), offset, "corrupt gzip member"
        return block.getvalue(), offset - len(inflater.unused_data), None


class BlockCache(io.RawIOBase):
    """A seekable stream over a large member that caches the two most recently read blocks."""

    def __init__(
        self, source: CompressedReader, checkpoints: list[InflateCheckpoint], size: int
    ) -> None:
        @lru_cache(maxsize=2)
        def load_block(index: int) -> bytes:
            return source.block_at(
                checkpoints[index].offset, checkpoints[index].inflater.copy()
            )[0]

        self._block = load_block
        self._starts = [checkpoint.start for checkpoint in checkpoints]
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        block_index = bisect_right(self._starts, self._position) - 1
        offset_in_block = self._position - self._starts[block_index]
        data = self._block(block_index)[offset_in_block : offset_in_block + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
