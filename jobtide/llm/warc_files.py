"""Encode and decode WARC 1.1 (ISO 28500) files. Each record is a separate gzip member to allow random access."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_DOUBLE_CRLF = b"\r\n\r\n"
_CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class Record(NamedTuple):
    """A WARC record with its byte range in the file, header fields and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_DOUBLE_CRLF)[2]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Spark-style location: a local path or an HDFS, S3, GCS or Azure URI."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), str(
            Path(parts.path if parts.scheme else uri).absolute()
        )
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    return format_digest(hashlib.sha1(payload).digest())


def build_http_response(payload: bytes, content_length: int) -> bytes:
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % content_length
    )
    return header + _DOUBLE_CRLF + payload


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int = 4
) -> bytes:
    """Encode a gzipped record, omitting null fields and percent-encoding control characters to prevent header injection."""
    field_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    lines = ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    header = "\r\n".join(
        _CONTROL_CHARACTER_PATTERN.sub(lambda match: quote(match.group()), line)
        for line in lines
    )
    return zlib.compress(
        header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        compression_level,
        _GZIP_WBITS,
    )


def decode_records(stream: BinaryIO, offset: int = 0) -> Iterator[Record]:
    """Yield records from a stream already positioned at ``offset``. Raise on a truncated or corrupt record."""
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        header, _, body = b"".join(chunks).partition(_DOUBLE_CRLF)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.removeprefix(" ")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith("WARC/") or fields.get("Content-Length") != str(
            len(body) - len(_DOUBLE_CRLF)
        ):
            raise ValueError(f"No WARC record at offset {offset}")
        yield Record(offset, length, fields, body[: -len(_DOUBLE_CRLF)])
        offset += length
