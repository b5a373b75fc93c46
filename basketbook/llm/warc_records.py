"""Encoding and parsing of WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The standard's profile URI for revisits of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """The unique key of a page record. `repeat` is a sequence number for exact duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _make_urn(json.dumps(self))

    @property
    def target(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def encode_warcinfo(name: str, date: str) -> bytes:
    """Encode the `warcinfo` record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_urn(name),
        "WARC-Date": date,
    }
    block = b"software: basketbook\r\nformat: WARC File Format 1.1\r\n"
    return _encode_gzip_member(
        fields | {"Content-Type": "application/warc-fields"}, block, level=1
    )


def encode_page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str, level: int
) -> bytes:
    """Encode a `response` record, or a `revisit` without the payload if `original` is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(capture.digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    return _encode_gzip_member(fields, block, level)


def read_page_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a compressed archive, verifying their digests."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while version := archive.readline():
            if not version.startswith(b"WARC/"):
                raise DamagedArchive(f"a record starts with {version[:20]!r}")
            fields = {}
            while line := archive.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = archive.read(int(fields["content-length"]))
            _verify_digest(fields, "warc-block-digest", block)
            if archive.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise DamagedArchive(f"{fields['warc-record-id']} is cut short")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_page_record(fields, block)


def _parse_page_record(fields: Mapping[str, str], block: bytes) -> dict:
    payload = None
    if fields["warc-type"] == "response":
        payload = block.partition(_BLANK_LINE)[2]
        _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_id": fields.get("warc-refers-to"),
        "payload_digest": base64.b32decode(
            fields["warc-payload-digest"].partition(":")[2]
        ).hex(),
        "payload": payload,
    }


def _verify_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    if fields.get(field_name) != _format_digest(hashlib.sha1(content).digest()):
        raise DamagedArchive(
            f"{fields['warc-record-id']} does not match its {field_name}"
        )


def _encode_gzip_member(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    digest = _format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, level, mtime=0)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _make_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
