"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

RESPONSE = "response"
REVISIT = "revisit"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    fields = (
        line.partition(":") for line in data[start:end].decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" ") for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a revisit record if ``refers_to_record`` is set, otherwise a response.

    A revisit keeps the HTTP headers, including the payload length, but omits the payload.
    """
    payload = page["payload"]
    is_revisit = page["refers_to_record"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{page['refers_to_record']}>",
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": page["refers_to"],
        }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_records(data: bytes) -> Iterator[dict]:
    """Parse records written by `format_record`. Raise ValueError on a payload digest mismatch."""
    start = 0
    while start < len(data):
        fields, block_start = _parse_header(data, start)
        http_fields, payload_start = _parse_header(data, block_start)
        end = block_start + int(fields["content-length"])
        payload = data[payload_start:end] if fields["warc-type"] == RESPONSE else None
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "page_id": _number(fields.get("page-id")),
            "url": fields["warc-target-uri"],
            "payload_bytes": int(http_fields["content-length"]),
            "payload_digest": digest,
            "refers_to": _number(fields.get("refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload": payload,
        }
        start = end + len(_BLANK_LINE)


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
