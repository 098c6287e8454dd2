"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record.

Members are written with the conventional ``sl`` extra field, which holds their compressed and
uncompressed sizes. After parsing a header, a reader can seek past the block without decompressing.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"

# The gzip header up to the sizes: magic number, deflate, FEXTRA flag, zero mtime, ``sl`` header.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_UINT32_PAIR_FORMAT = "<II"
_HEAD_STEP = 2**9
_INPUT_STEP = 2**13
_SKIP_STEP = 2**20
_MAX_HEAD = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a file is not a valid WARC archive or is truncated mid-record."""


def serialize_record(
    fields: Iterable[tuple[str, str]], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, percent-encoding line breaks so they cannot terminate a field."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + HEADER_TERMINATOR + block + HEADER_TERMINATOR
    if not compress:
        return record
    compressed = zlib.compress(record, 4, wbits=-zlib.MAX_WBITS)
    member_size = (
        len(_GZIP_MEMBER_PREFIX)
        + 2 * struct.calcsize(_UINT32_PAIR_FORMAT)
        + len(compressed)
    )
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    return (
        _GZIP_MEMBER_PREFIX
        + struct.pack(_UINT32_PAIR_FORMAT, member_size, len(record))
        + compressed
        + trailer
    )


def scan_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's fields, keyed by lowercased name, and a function that reads its block.

    A block that is still unread when the iterator advances is skipped.
    """
    is_gzip = stream.read(2) == _GZIP_MEMBER_PREFIX[:2]
    stream.seek(0)
    reader = _GzipArchiveReader(stream) if is_gzip else _ArchiveReader(stream)
    while fields := reader.next_fields():
        yield fields, reader.read_block


class _ArchiveReader:
    """Reads an uncompressed archive using a small read-ahead buffer."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.ahead = b""
        self.block_size = 0

    def next_fields(self) -> dict[str, str]:
        """Skip the rest of this record and parse the next header. Return an empty dict at EOF."""
        if self.block_size > len(self.ahead):
            self._skip(self.block_size - len(self.ahead))
        buffer = self.ahead[self.block_size :]
        while HEADER_TERMINATOR not in (buffer := buffer.lstrip(b"\r\n")):
            chunk = self._read(max(_HEAD_STEP, len(buffer)))
            if not chunk and not buffer:
                return {}
            if not chunk or len(buffer) > _MAX_HEAD:
                raise CorruptArchiveError("A record's head does not end.")
            buffer += chunk
        header, _, self.ahead = buffer.partition(HEADER_TERMINATOR)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError("A record lacks its version or its length.")
        self.block_size = int(fields["content-length"])
        return fields

    def read_block(self) -> bytes:
        chunks = [self.ahead[: self.block_size]]
        remaining = self.block_size - len(chunks[0])
        self.ahead, self.block_size = self.ahead[self.block_size :], 0
        while remaining:
            chunks.append(self._read(remaining))
            if not chunks[-1]:
                raise CorruptArchiveError("A record's block is cut off.")
            remaining -= len(chunks[-1])
        return b"".join(chunks)

    def _read(self, max_bytes: int) -> bytes:
        return self.stream.read(max_bytes)

    def _skip(self, size: int) -> None:
        self._seek_end(self.stream.tell() + size)

    def _seek_end(self, end_offset: int) -> None:
        """Seek to a block's end, reading its last byte because a seek cannot detect truncation."""
        self.stream.seek(end_offset - 1)
        if not self.stream.read(1):
            raise CorruptArchiveError("A record's block is cut off.")


class _GzipArchiveReader(_ArchiveReader):
    """Decompresses only the bytes requested, whether or not records align with gzip members."""

    def __init__(self, stream: BinaryIO):
        super().__init__(stream)
        self.inflater = None
        self.next_member = 0
        self.stated_rest: int | None = None

    def _read(self, max_bytes: int) -> bytes:
        while True:
            if self.inflater:
                compressed = self.inflater.unconsumed_tail or self.stream.read(
                    _INPUT_STEP
                )
            elif not (compressed := self._open_member()):
                return b""
            data = self.inflater.decompress(compressed, max_bytes)
            if self.inflater.eof:
                self.next_member = self.stream.tell() - len(self.inflater.unused_data)
                self.inflater = self.stated_rest = None
            elif not compressed and not data:
                raise CorruptArchiveError("A gzip member is cut off.")
            elif self.stated_rest is not None:
                self.stated_rest -= len(data)
            if data:
                return data

    def _skip(self, size: int) -> None:
        if self.stated_rest == size + len(HEADER_TERMINATOR):
            self.inflater = self.stated_rest = None
            self._seek_end(self.next_member)
            return
        while size:
            if not (data := self._read(min(size, _SKIP_STEP))):
                raise CorruptArchiveError("A record's block is cut off.")
            size -= len(data)

    def _open_member(self) -> bytes:
        self.stream.seek(self.next_member)
        compressed = self.stream.read(_INPUT_STEP)
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if compressed else None
        has_extra = compressed[3:4] == _GZIP_MEMBER_PREFIX[3:4]
        extra_header = compressed[10 : len(_GZIP_MEMBER_PREFIX)]
        if (
            has_extra
            and extra_header == _GZIP_MEMBER_PREFIX[10:]
            and len(compressed) >= len(_GZIP_MEMBER_PREFIX) + 8
        ):
            member_size, self.stated_rest = struct.unpack_from(
                _UINT32_PAIR_FORMAT, compressed, len(_GZIP_MEMBER_PREFIX)
            )
            self.next_member += member_size
        return compressed
