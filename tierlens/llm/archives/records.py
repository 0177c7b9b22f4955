"""Serialize and parse individual WARC records (ISO 28500, version 1.1)."""

import base64
import hashlib
import zlib
from typing import NamedTuple

from tierlens.llm.archives.zip_directory import GZIP, ArchiveError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A single WARC record.

    A revisit record has no `payload`; `refers_to` is the `record_id` of the response that stores it.
    `payload_digest` is the SHA-1 of the full payload in lowercase hex.
    """

    record_id: str | None
    record_type: str | None
    url: str | None
    date: str | None
    page_id: int | None
    refers_to: str | None
    status: int | None
    content_type: str | None
    payload_digest: str | None
    payload: bytes | None


def format_record(record: Record) -> bytes:
    """Serialize a response or revisit record wrapping an HTTP response. Header values must not contain line breaks."""
    http_header = (
        f"HTTP/1.1 {record.status} OK\r\nContent-Type: {record.content_type}\r\n"
    )
    if record.payload is not None:
        http_header += f"Content-Length: {len(record.payload)}\r\n"
    block = f"{http_header}\r\n".encode() + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-Page-ID": record.page_id,
        "WARC-Refers-To": record.refers_to,
        "WARC-Profile": record.refers_to and _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _split_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the start line, the header fields keyed by lowercase name, and the body."""
    header, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    pairs = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def _sha1_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, digest = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if text.removeprefix("-").isdecimal() and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. Raises if it is truncated or its payload digest does not match."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP)
    version, fields, body = _split_header(data)
    length = _parse_int64(fields.get("content-length", ""))
    if (
        not version.startswith("WARC/")
        or length is None
        or not 0 <= length <= len(body)
    ):
        raise ArchiveError("this is not a whole WARC record")

    payload = body[:length]
    status = None
    content_type = fields.get("content-type")
    if content_type and content_type.startswith("application/http"):
        status_line, http_fields, payload = _split_header(payload)
        status = _parse_int64(status_line.partition(" ")[2][:3])
        content_type = http_fields.get("content-type")

    record_type = fields.get("warc-type")
    digest = _sha1_to_hex(fields.get("warc-payload-digest", ""))
    if record_type == "revisit":
        payload = None
    else:
        expected_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ArchiveError("the payload does not have the stated digest")
    return Record(
        record_id=fields.get("warc-record-id"),
        record_type=record_type,
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        page_id=_parse_int64(fields.get("warc-page-id", "")),
        refers_to=fields.get("warc-refers-to"),
        status=status,
        content_type=content_type,
        payload_digest=digest,
        payload=payload,
    )
