"""Record-at-a-time parsing of ARC (versions 1 and 2) and WARC 1.1 files, and serialisation of WARC records."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa

from ledgerloom.llm.raw_files import open_file

# The fields of an ARC header line, by version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
ARC_DESCRIPTION = b"filedesc:"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
READ_CHUNK_BYTES = 2**24
GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Arrow codec names for non-gzip compression formats, by file extension.
COMPRESSIONS = {"bz2": "bz2", "lz4": "lz4", "zst": "zstd"}

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is its header's uncompressed position; ``skipped`` counts invalid bytes before it."""

    version: int
    offset: int
    skipped: int
    fields: dict[str, str]
    block: bytes

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields["length"])


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members, reading up to the last available byte of a truncated file."""

    def __init__(self, source: pa.NativeFile, may_be_cut: bool):
        self._source = source
        self._may_be_cut = may_be_cut
        self._member, self._stored = None, b""

    def readable(self) -> bool:
        return True

    def close(self) -> None:
        self._source.close()
        super().close()

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (
            (compressed := self._stored or self._source.read(2**16)) or self._member
        ):
            member = self._member or zlib.decompressobj(GZIP_FORMAT)
            decompressed = member.decompress(compressed, len(buffer))
            self._member, self._stored = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if not (compressed or decompressed or member.eof):
                if self._may_be_cut:
                    break
                raise ValueError("the compressed file is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def open_archive(
    path: str, content: bytes | None = None, may_be_cut: bool = False
) -> BinaryIO:
    """Open a file as a binary stream, decompressing it based on its extension (e.g. ``.gz``).

    Reading a truncated gzip member raises ``ValueError``, or is treated as EOF if ``may_be_cut`` is set.
    """
    source = open_file(path, content)
    extension = path.rpartition(".")[2]
    if extension == "gz":
        return io.BufferedReader(
            _MultiMemberGzipReader(
                pa.input_stream(source, buffer_size=2**22), may_be_cut
            ),
            2**20,
        )
    return io.BufferedReader(
        pa.input_stream(source, COMPRESSIONS.get(extension)), 2**20
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_arc_header(line: bytes, version: int) -> dict[str, str] | None:
    """Parse a header line, or return None if invalid. Split from the right because old crawlers left spaces in URLs."""
    field_names = ARC_FIELDS[version]
    values = line.rstrip().rsplit(b" ", len(field_names) - 1)
    if (
        len(values) < len(field_names)
        or not values[2].isdigit()
        or len(values[2]) < 8
        or not values[-1].isdigit()
    ):
        return None
    return {
        name: value.decode(errors="replace") for name, value in zip(field_names, values)
    }


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the capture records of an ARC file. Each ``filedesc`` record sets the version for subsequent headers.

    Content is read by its declared length without validation. Invalid lines are skipped where a header is expected.
    Raises ``ValueError`` if content precedes the first ``filedesc`` record or the version is not 1 or 2. Truncated
    files are tolerated: the last record is returned partially, or dropped if its header line is incomplete.
    """
    version, position, skipped_bytes = None, 0, 0
    while line := stream.readline():
        offset, position = position, position + len(line)
        is_arc = version or line.startswith(ARC_DESCRIPTION[: len(line)])
        if line.isspace() or (is_arc and not line.endswith(b"\n")):
            continue
        if line.startswith(ARC_DESCRIPTION):
            if not (version_block := _read_block(stream, int(line.split()[-1]))):
                continue
            version = int(version_block.partition(b" ")[0])
            position = position + len(version_block)
        if version not in ARC_FIELDS:
            raise ValueError("not an ARC file of version 1 or 2")
        if line.startswith(ARC_DESCRIPTION):
            continue
        if fields := _parse_arc_header(line, version):
            block = _read_block(stream, int(fields["length"]))
            yield ArcRecord(version, offset, skipped_bytes, fields, block)
            position, skipped_bytes = position + len(block), 0
        else:
            skipped_bytes += len(line)


def to_warc_date(arc_date: str) -> str:
    """Convert ``YYYYMMDDhhmmss`` to ISO 8601, zero-padding missing time digits. Return ``UNKNOWN_DATE`` if invalid."""
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return UNKNOWN_DATE


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and raw payload. Non-HTTP data has no headers."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse ``Name: value`` headers into a dict keyed by lowercase name, skipping the start line."""
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in lines
        if colon
    }


def serialize_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers set to None and percent-encoding control characters in the rest."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    if _CONTROL_CHARS.search("".join(lines)):
        lines = [
            _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
            for line in lines
        ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` per record, with lowercase header names. Raise ``ValueError`` on a corrupt record."""
    while version_line := stream.readline():
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        header_lines = [version_line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        headers = parse_headers(b"".join(header_lines))
        length = int(headers.get("content-length", -1))
        block = _read_block(stream, length)
        if len(block) != length:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is cut off"
            )
        yield headers, block
