"""Builds and parses individual WARC (Web ARChive) 1.1 records, as specified by ISO 28500."""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard allows extension fields. These two link a record back to its source table.
PAGE_ID = "WARC-Page-ID"
REFERRED_PAGE_ID = "WARC-Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class WarcRecord:
    """A raw WARC record: the header (``head``, including the trailing blank line) and the content ``block``."""

    head: bytes
    block: bytes

    def __bytes__(self) -> bytes:
        return b"".join([self.head, self.block, b"\r\n\r\n"])

    def field(self, name: str) -> str | None:
        return self._fields.get(name.lower())

    def number(self, name: str) -> int | None:
        """Return a header field as a 64-bit integer, or None if it is missing or invalid."""
        return _parse_int64(self.field(name) or "")

    @property
    def size(self) -> int:
        return len(self.head) + len(self.block)

    @property
    def http_head(self) -> bytes:
        """The block's HTTP headers, including the trailing blank line. Empty if the block is not an HTTP message."""
        if not (self.field("Content-Type") or "").startswith("application/http"):
            return b""
        header_end = self.block.find(b"\r\n\r\n")
        return self.block if header_end < 0 else self.block[: header_end + 4]

    @property
    def payload(self) -> bytes | None:
        """The payload, or None for a revisit record, whose payload is stored in the referenced record."""
        return (
            None
            if self.field("WARC-Type") == REVISIT
            else self.block[len(self.http_head) :]
        )

    @property
    def announced_length(self) -> int | None:
        """The Content-Length declared in the HTTP headers, which revisit records retain."""
        return _parse_content_length(self.http_head)

    @cached_property
    def _fields(self) -> dict[str, str]:
        return _parse_header_fields(self.head)


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def response(
    record_id: str, date: str, page_id: int | None, url: str | None, payload: bytes
) -> WarcRecord:
    """Build a response record that wraps a page in a synthetic HTTP response. A missing URL becomes ``about:blank``."""
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID: page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    return _build_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)


def build_revisit_record(
    duplicate: WarcRecord, original_id: str, original_page_id: int | None
) -> WarcRecord:
    """Convert a duplicate response to a revisit record, replacing its payload with a reference to the original."""
    copied_fields = (
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
        PAGE_ID,
        "Content-Type",
    )
    reference = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        REFERRED_PAGE_ID: original_page_id,
    }
    return _build_record(
        {"WARC-Type": REVISIT}
        | {name: duplicate.field(name) for name in copied_fields}
        | reference,
        duplicate.http_head,
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Blocks are read by Content-Length, so they may contain any bytes."""
    while version_line := stream.readline(_MAX_LINE_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("Not a WARC record")
        lines = [version_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline(_MAX_LINE_BYTES))
        header = b"".join(lines)
        length = _parse_content_length(header)
        if (
            not lines[-1]
            or length is None
            or len(block := _read_up_to(stream, length)) < length
        ):
            raise ValueError("A record is cut off or has no length")
        yield WarcRecord(header, block)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt Content-Length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_content_length(header: bytes) -> int | None:
    length = _parse_int64(_parse_header_fields(header).get("content-length", ""))
    return None if length is None or length < 0 else length


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,40}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _build_record(fields: dict[str, object], block: bytes) -> WarcRecord:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return WarcRecord(
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(), block
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the header's first line into a dict keyed by lowercase name. Folded lines are joined."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }
