"""Streaming I/O for WARC records (ISO 28500) that buffers at most one chunk of a record at a time."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_CHUNK_BYTES = 1024 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024


class DamagedArchive(ValueError):
    """Raised when the input is not a sequence of complete WARC records. The first ``sound_records`` are recoverable."""

    def __init__(self, message: str, sound_records: int = 0) -> None:
        super().__init__(message)
        self.sound_records = sound_records


@dataclass(frozen=True)
class RecordHeader:
    """A WARC record header: the raw bytes and the parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, or return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchive(f"expected the start of a record, found {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise DamagedArchive("a record's header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise DamagedArchive("a record has no length")
    return RecordHeader(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block that follows ``header`` in chunks."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise DamagedArchive("the archive ends within a record")
        remaining_bytes -= len(chunk)
        yield chunk


def write_gzip_member(file: BinaryIO, chunks: Iterable[bytes], gzip_level: int) -> int:
    """Write ``chunks`` as a single gzip member and return its compressed size in bytes."""
    compressor = zlib.compressobj(gzip_level, wbits=GZIP_FORMAT)
    return sum(file.write(compressor.compress(chunk)) for chunk in chunks) + file.write(
        compressor.flush()
    )
