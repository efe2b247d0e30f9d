"""Serialize, stream and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

END_OF_RECORD = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maximum size of a single read, regardless of the length a corrupt archive declares.
MAX_HEADER_BYTES = READ_BYTES = 2**20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    pass


def labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a response record, or a revisit record without the payload if the page has an `original`."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    original = page["original"]
    block = http_header.encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": labelled_digest(page["sha1"]),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = warc_date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + END_OF_RECORD


def _record_id(page: dict) -> str:
    return f"<urn:page:{page['page_id']}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation) if page["url"] else "about:blank"


def split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split WARC or HTTP content into its header fields, keyed by lowercase name, and its body."""
    header, *rest = _BLANK_LINE.split(content, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, b"".join(rest)


def stream_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and byte chunks. The chunks must be consumed before reading the next record.

    Records are delimited by their Content-Length, so a payload may contain arbitrary bytes, including another archive.
    """
    while header := stream.readline(MAX_HEADER_BYTES):
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not begin with its version")
        while not header.endswith((b"\n\r\n", b"\n\n")):
            if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
                raise CorruptArchiveError("a header does not end")
            header += line
        fields, _ = split_header(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record does not state its length")
        yield fields, _iter_record_chunks(header, stream, int(fields["content-length"]))


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining_bytes: int
) -> Iterator[bytes]:
    yield header
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, READ_BYTES))):
            raise CorruptArchiveError("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
    yield END_OF_RECORD


def parse_record(record: bytes) -> dict:
    """Parse a complete record into its metadata and payload.

    Revisit records have no payload, so their size and digest are taken from the headers.
    """
    fields, body = split_header(record)
    http_fields = {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = split_header(payload)
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = fields.get("warc-payload-digest")
        payload = None
    else:
        size = len(payload)
        digest = labelled_digest(hashlib.sha1(payload).digest())
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
