"""Encode WARC records (ISO 28500) as gzip members and find record boundaries from any byte offset in an archive."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
SIGNATURE = b"WARC/"

READ_BYTES = 1 << 21
DECOMPRESS_CHUNK_BYTES = 1 << 14

# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65_535


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or does not contain exactly one WARC record per gzip member."""


@dataclass(frozen=True)
class Record:
    """A WARC record in the byte range [`offset`, `end`). Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
        compression_level,
        GZIP_FORMAT,
    )


class Archive:
    """A reader for an open `.warc.gz` file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffered_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start within a byte range, reading each one in full."""
        offset = (
            next(filter(self._is_boundary, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < min(end, self._size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # The next split would skip a corrupt record as a false positive, so report it here.
        if not self._is_boundary(offset):
            raise ArchiveError(
                f"{self._name} has no valid record at or shortly after byte {offset}"
            )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, DECOMPRESS_CHUNK_BYTES):
            chunk = self._read(
                chunk_start,
                min(DECOMPRESS_CHUNK_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            position = -1
            while (position := chunk.find(GZIP_MAGIC, position + 1)) >= 0:
                yield chunk_start + position

    def _is_boundary(self, offset: int) -> bool:
        """Return whether consecutive valid records run from `offset` to EOF, or for longer than a stored block.

        One valid record is not enough: a payload may itself be an archive, which deflate stores uncompressed.
        """
        lookahead_end = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record in the gzip member at `offset`. Return None if its checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, DECOMPRESS_CHUNK_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not SIGNATURE.startswith(content[: len(SIGNATURE)]):
                return None
            end += len(chunk) - len(decompressor.unused_data)
        raw_headers, _, body = bytes(content).partition(BLANK_LINE)
        unfolded = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != BLANK_LINE
        ):
            return None
        return Record(offset, end, headers, body[: int(length)])

    def _read(self, offset: int, num_bytes: int) -> bytes:
        if offset < self._buffered_at or min(
            offset + num_bytes, self._size
        ) > self._buffered_at + len(self._buffer):
            self._buffer, self._buffered_at = (
                self._file.read_at(READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffered_at : offset - self._buffered_at + num_bytes
        ]
