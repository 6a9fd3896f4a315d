"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31

Fields = dict[str, list[str]]


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member so that readers can seek to any record."""
    header = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n" % (
        format_fields(fields),
        len(block),
    )
    return zlib.compress(b"".join([header, block, b"\r\n\r\n"]), level, _GZIP_WBITS)


def iter_records(content: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped file.

    If the file is corrupt, yields the valid records up to that point and then raises ValueError.
    """
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=_ChunkedReader(content))
    try:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
            lines = []
            while (line := stream.readline()).strip():
                lines.append(line)
            fields = parse_fields(b"".join(lines))
            length = int(fields.get("content-length", ["-1"])[0])
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError("a record has no length or is cut off")
            yield fields, block
    except (EOFError, OverflowError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"unreadable data: {error}") from error


def parse_fields(header: bytes) -> Fields:
    """Map each lower-cased field name to its values. Indented lines continue the previous value."""
    fields: Fields = {}
    values: list[str] = []
    for line in header.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if values and line.startswith((" ", "\t")):
            values[-1] += " " + line.strip()
        elif colon:
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


class _ChunkedReader(io.BytesIO):
    """Caps the read size, because the gzip reader copies its unused input after each member."""

    def read(self, size: int = -1) -> bytes:
        return super().read(min(size, 4096))
