"""Serialize and parse WARC 1.1 records, and format their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
from datetime import datetime
from urllib.parse import quote

PARSED_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "refers_to_record",
    "payload",
)

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)")


def encode_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding spaces, control characters and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as a response record, or as a revisit without a payload if ``refers_to_record`` is set."""
    is_revisit = page["refers_to_record"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def format_index_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the SURT-style URL key, the timestamp and the record's byte range in ``filename``."""
    url = page["url"].lower()
    match = _URL_PATTERN.match(url)
    key = (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}" if match else url
    )
    mime = "text/html" if page["refers_to_record"] is None else "warc/revisit"
    entry = {
        "url": page["url"],
        "mime": mime,
        "status": 200,
        "digest": _format_digest(bytes.fromhex(page["sha1"])),
    }
    location = {"filename": filename, "offset": offset, "length": length}
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry | location)}\n"


def parse_record(record: bytes) -> tuple:
    """Parse a record into ``PARSED_COLUMNS`` values, raising ``ValueError`` on an invalid block length or SHA-1 digest.

    For an HTTP block, the payload is the raw message body; transfer and content encodings are not decoded.
    """
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("The bytes are not a whole WARC record.")
    block = body[:length]
    expected_digest = headers.get("warc-block-digest", "").lower()
    digest = hashlib.sha1(block).digest()
    if expected_digest.startswith("sha1:") and expected_digest not in (
        _format_digest(digest).lower(),
        f"sha1:{digest.hex()}",
    ):
        raise ValueError(
            f"The record {headers.get('warc-record-id')} fails its digest."
        )

    page_id = headers.get("warc-page-id", "")
    return (
        headers.get("warc-record-id"),
        headers.get("warc-type"),
        int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        headers.get("warc-target-uri"),
        headers.get("warc-refers-to"),
        (
            block.partition(_BLANK_LINE)[2]
            if headers.get("content-type", "").startswith("application/http")
            else block
        ),
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
