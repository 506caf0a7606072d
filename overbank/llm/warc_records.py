"""Executor-side helpers to encode and decode individual WARC 1.1 records."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

RECORD_FIELDS = """
    record_id string, record_type string, page_id bigint, url string, captured_at string,
    refers_to_record string, payload binary, payload_digest string"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe in headers and index lines."""
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def encode_record(page: dict, captured_at: str) -> bytes:
    """Encode a page as a gzip member: a response with its ``payload``, or a revisit if it has an ``original``."""
    original = page["original"]
    payload = page["payload"] or b""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha1"]),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": captured_at,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def decode_record(data: bytes) -> dict:
    """Parse one record, optionally gzipped, into ``RECORD_FIELDS``. Raises ``ValueError`` if it is corrupt.

    The payload is the raw content block after any HTTP header. Its digest is recomputed and must
    match the declared digest. A revisit record has no payload and returns its declared digest.
    """
    try:
        data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"the record cannot be decompressed: {error}") from error
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the record is cut off or is no WARC record")

    payload, digest = None, None
    if digest_match := re.fullmatch(
        r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    ):
        digest = digest_match[1]
    if fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        digest = payload_digest(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError("the payload does not match its digest")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _try_parse_long(fields.get("warc-page-id", "")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": digest,
    }


def _try_parse_long(text: str) -> int | None:
    """Parse a signed 64-bit integer or return ``None``, since other writers may use non-numeric page ids."""
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _record_id(page: dict, sha1: bytes) -> str:
    """Derive a deterministic id from the page, so a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {target_uri(page['url'])} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
