"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Revisit records have the payload digest and size but no payload."""

    record_id: str
    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    warc_date: str,
) -> tuple[str, int | None, bytes]:
    """Serialize a response record, or a revisit record if `refers_to` is set to a page id.

    Returns the record id, page id and record bytes.
    """
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    content_block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    record_id = _record_id(page_id, digest)
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    if refers_to is not None:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{_record_id(refers_to, digest)}>"
        warc_headers["Refers-To-Page-ID"] = refers_to
    return (
        record_id,
        page_id,
        _format_headers("WARC/1.1", warc_headers) + content_block + _HEADER_TERMINATOR,
    )


def parse_records(data: bytes, offset: int = 0) -> Iterator[WarcRecord]:
    """Yield the records starting at `offset`. Raises ValueError on a payload digest mismatch."""
    while offset < len(data):
        warc_headers, block_start = _parse_headers(data, offset)
        http_headers, body_start = _parse_headers(data, block_start)
        block_end = block_start + int(warc_headers["Content-Length"])
        digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = (
            data[body_start:block_end]
            if warc_headers["WARC-Type"] == "response"
            else None
        )
        if payload is not None and _payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of {warc_headers['WARC-Record-ID']} is damaged."
            )
        page_id, refers_to = (
            int(warc_headers[name]) if name in warc_headers else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield WarcRecord(
            warc_headers["WARC-Record-ID"].strip("<>"),
            page_id,
            warc_headers["WARC-Target-URI"],
            warc_headers["WARC-Type"],
            refers_to,
            digest,
            int(http_headers["Content-Length"]) if payload is None else len(payload),
            payload,
        )
        offset = block_end + len(_HEADER_TERMINATOR)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_HEADER_TERMINATOR, offset)
    _, *lines = data[offset:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_HEADER_TERMINATOR)
