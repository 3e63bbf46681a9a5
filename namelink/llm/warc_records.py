"""Serialize and parse individual WARC 1.1 (ISO 28500) records. Serialization is deterministic."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_CRLF = b"\r\n"
_GZIP_WBITS = 31
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """A single fetch of a page. `identity` is a digest of the other fields and the payload."""

    page_id: int | None
    url: str | None
    date: str
    identity: str

    def record_id(self, copy_idx: int = 0) -> str:
        """Return the record id for the given copy of this capture."""
        return _record_id(f"{self.identity}/{copy_idx}")

    def target(self) -> str:
        """Return the header-safe URL, with spaces, line breaks and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has no payload, only the digest of the original payload."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    date: str
    payload_digest: str | None
    refers_to: str | None
    payload: bytes | None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    """Build the compressed `warcinfo` record written at the start of a file."""
    headers = {"WARC-Record-ID": _record_id(_digest(first_record)), "WARC-Date": date}
    block = b"software: namelink\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        "warcinfo", headers | {"Content-Type": "application/warc-fields"}, block
    )


def response(capture: Capture, payload: bytes) -> bytes:
    """Build a compressed response record containing `payload`."""
    return _build_gzip_member(
        "response",
        _build_capture_headers(capture, 0, _digest(payload)),
        _build_http_header(len(payload)) + payload,
    )


def revisit(
    capture: Capture, copy_idx: int, original: Capture, sha1: bytes, n_bytes: int
) -> bytes:
    """Build a compressed revisit record that refers to the `original` response for its payload."""
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": original.date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(
        "revisit",
        _build_capture_headers(capture, copy_idx, format_digest(sha1))
        | revisit_headers,
        _build_http_header(n_bytes),
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from an uncompressed stream. Raises on a truncated record or a digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != 2 * _CRLF:
            raise ValueError("A record does not have its stated length")
        _verify_digest(block, headers.get("warc-block-digest"))
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> Record:
    payload = None
    digest = headers.get("warc-payload-digest")
    page_id = headers.get("warc-page-id")
    if headers["warc-type"] == "response":
        payload = block.partition(2 * _CRLF)[2]
        _verify_digest(payload, digest)
    return Record(
        headers["warc-record-id"],
        headers["warc-type"],
        int(page_id) if page_id else None,
        headers["warc-target-uri"],
        headers["warc-date"],
        digest,
        headers.get("warc-refers-to"),
        payload,
    )


def _verify_digest(content: bytes, expected: str | None) -> None:
    if expected is not None and expected != _digest(content):
        raise ValueError(f"A record does not match its digest {expected}")


def _build_capture_headers(
    capture: Capture, copy_idx: int, payload_digest: str
) -> dict[str, object]:
    return {
        "WARC-Record-ID": capture.record_id(copy_idx),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target(),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }


def _build_http_header(n_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % n_bytes
    )


def _build_gzip_member(
    record_type: str, headers: dict[str, object], block: bytes
) -> bytes:
    """Serialize a record as its own gzip member, so that files can be concatenated and split at record boundaries."""
    headers = {
        "WARC-Type": record_type,
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, 2 * _CRLF]),
        wbits=_GZIP_WBITS,
    )


def _digest(content: bytes) -> str:
    return format_digest(hashlib.sha1(content).digest())


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, name)}>"
