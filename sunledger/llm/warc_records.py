"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is gzipped separately to allow random access."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC extension fields that store page IDs.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 14


class Capture(NamedTuple):
    """A single page fetch. `date` is an ISO 8601 UTC timestamp, such as 2024-01-31T12:00:00Z."""

    page_id: int | None
    url: str | None
    date: str

    def target(self) -> str:
        """Return the URL with whitespace and control characters percent-encoded for use in a header."""
        return re.sub(
            r"[\s\x00-\x1f\x7f]",
            lambda match: quote(match[0]),
            self.url or "about:blank",
        )

    def record_id(self, payload_digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target()} {self.date} {self.page_id} {payload_digest}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record, with the offset and length of its compressed bytes in the file."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block into HTTP response headers and body."""
        return _parse_headers(self.block)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: sunledger\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit with only HTTP headers if given an `original` with the same payload."""
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(payload_digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": original.date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
    headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _compress_record(fields, headers if original else headers + payload)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Stream records one at a time from the current position of `source`. Raise an error if the file is corrupt."""
    offset = position = source.tell()
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while buffer := memoryview(source.read(_READ_BYTES)):
        while buffer:
            chunk = buffer[:_INFLATE_BYTES]
            parts.append(decompressor.decompress(chunk))
            bytes_consumed = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[bytes_consumed:]
            position = position + bytes_consumed
            if decompressor.eof:
                fields, body = _parse_headers(b"".join(parts))
                if body[int(fields["Content-Length"]) :] != _BLANK_LINE:
                    raise ValueError(
                        f"the record at byte {offset} doesn't have its stated length"
                    )
                yield Record(
                    offset, position - offset, fields, body.removesuffix(_BLANK_LINE)
                )
                offset = position
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
    if position > offset:
        raise ValueError(f"the record at byte {offset} is cut off")


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    headers = _format_headers(
        "WARC/1.1",
        {
            **fields,
            "WARC-Block-Digest": f"sha1:{digest(block)}",
            "Content-Length": len(block),
        },
    )
    return zlib.compress(headers + block + _BLANK_LINE, level=1, wbits=_GZIP_WBITS)
