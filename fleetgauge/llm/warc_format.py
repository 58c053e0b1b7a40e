"""Build, serialise and parse WARC 1.1 (ISO 28500) response, revisit and warcinfo records."""

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"


class WarcError(ValueError):
    """Raised when an archive is incomplete, is corrupt or already exists at the output path."""


@dataclass(frozen=True)
class Record:
    headers: Mapping[str, object]
    block: bytes

    def serialised(self) -> bytes:
        """Serialise the record, recomputing its content length and block digest. Headers set to None are omitted."""
        headers = {
            **self.headers,
            "WARC-Block-Digest": digest_label(self.block),
            "Content-Length": len(self.block),
        }
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        )
        return b"".join([_VERSION, lines.encode(), b"\r\n", self.block, _BLANK_LINE])

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]


def digest_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> Record:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return Record(headers, b"software: fleetgauge\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None = None,
    occurrence: int = 0,
) -> Record:
    """Build a response record, or a revisit record if ``original`` gives the ``page_id`` and ``url`` of a response.

    Record ids are derived deterministically from the page and payload, so a revisit can reference a response written
    by another task. ``occurrence`` is the number of earlier records with the same page id and payload.
    """
    digest = digest_label(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, occurrence, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_url(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return Record(headers, http_headers + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _make_record_id(original["page_id"], digest, 0, date),
        "WARC-Refers-To-Target-URI": _encode_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return Record(headers | revisit_headers, http_headers + _BLANK_LINE)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``WarcError`` on a length or block digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise WarcError(f"A record begins with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or digest_label(
            block
        ) != headers.get("WARC-Block-Digest"):
            raise WarcError(f"Record {headers.get('WARC-Record-ID')} is damaged")
        yield Record(headers, block)


def _make_record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _encode_header_url(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL
