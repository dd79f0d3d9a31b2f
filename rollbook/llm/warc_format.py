"""Encode WARC records (ISO 28500) as individual gzip members and read them by byte range."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
# Maximum size of a DEFLATE stored block, which holds incompressible bytes verbatim.
_STORED_BLOCK = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not a gzip member with one WARC record."""


class Record(NamedTuple):
    """A WARC record with its byte range, header fields by lowercase name, and content block."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header stripped."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as one gzip member, omitting null fields and escaping control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            escaped = re.sub(
                r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            lines.append(f"{name}: {escaped}")
    header = "\r\n".join(lines).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records that start within a byte range, even if they end beyond it.

    Non-overlapping ranges that cover a file yield each record exactly once.

    Raises:
        CorruptArchiveError: For at least one of those ranges, if any part of the file is corrupt.
    """
    candidates = _magic_offsets(file, start, stop)
    offset = (
        next(
            (
                offset
                for offset in candidates
                if _find_corrupt_offset(file, file_size, offset) is None
            ),
            stop,
        )
        if start
        else 0
    )
    if offset >= min(stop, file_size):
        return
    while offset < min(stop, file_size) and (record := _read_record_at(file, offset)):
        yield record
        offset = record.stop
    # The next range would skip the records just before any corruption, so report it here.
    if (corrupt_offset := _find_corrupt_offset(file, file_size, offset)) is not None:
        raise CorruptArchiveError(f"there is no valid record at byte {corrupt_offset}")


def _magic_offsets(file: BinaryIO, start: int, stop: int) -> Iterator[int]:
    """Yield each offset in a byte range where the gzip magic bytes occur."""
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_CHUNK_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _find_corrupt_offset(file: BinaryIO, file_size: int, start: int) -> int | None:
    """Return the offset of the first invalid record within one stored block of ``start``, or None.

    A payload can itself be an archive, whose members are stored verbatim and decode as valid
    records. A sequence of such nested records cannot exceed one stored block or reach EOF.
    """
    offset = start
    while offset < file_size and offset - start <= _STORED_BLOCK:
        if (record := _read_record_at(file, offset)) is None:
            return offset
        offset = record.stop
    return None


def _read_record_at(file: BinaryIO, start: int) -> Record | None:
    """Read the record at an offset, or return None if its checksum, header or length is invalid."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while not decompressor.eof:
            chunk = file.read(_CHUNK_BYTES)
            content += decompressor.decompress(chunk)
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
    except zlib.error:
        return None
    header, _, body = bytes(content).partition(_BLANK_LINE)
    unfolded_header = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    field_parts = (line.partition(":") for line in unfolded_header.split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in field_parts}
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        return None
    return Record(
        start, file.tell() - len(decompressor.unused_data), fields, body[: int(length)]
    )
