"""Serialize and parse WARC 1.1 records: HTTP responses, and revisits that refer to a payload stored elsewhere."""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from casesift.tasks import ship_module_to_executors

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAYLOAD_TYPE = "text/html; charset=utf-8"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload binary"
)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    page: Mapping, payload: bytes, original: Mapping | None, date: str
) -> bytes:
    """Serialize a page as one gzip member: a response record, or a revisit record if an `original` page is given."""
    payload_digest = digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": PAYLOAD_TYPE, "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + BLANK_LINE,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def parse_archive(path: str, content: bytes) -> Iterator[tuple]:
    """Yield the response and revisit records of a plain or gzipped archive as `RECORD_SCHEMA` rows.

    Response digests are computed from the bytes read. A truncated or corrupt record raises `ValueError`.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.strip():
                yield from _parse_record(line, stream)
    except Exception as error:
        raise ValueError(f"damaged web archive {path}: {error!r}") from error


def _parse_record(first_line: bytes, stream: io.IOBase) -> Iterator[tuple]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with its version")
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower().removeprefix("warc-")] = value.strip()
    block = stream.read(length := int(fields["content-length"]))
    expected_digest = fields.get("block-digest", "")
    if len(block) != length or (
        expected_digest.startswith("sha1:")
        and expected_digest != f"sha1:{digest(block)}"
    ):
        raise ValueError(f"record {fields['record-id']} does not match its header")

    page_id = (
        int(fields["page-id"])
        if fields.get("page-id", "").lstrip("-").isdecimal()
        else None
    )
    header = (
        fields["record-id"],
        fields["type"],
        page_id,
        fields.get("target-uri"),
        fields.get("date"),
    )
    if fields["type"] == "response":
        payload = (
            block.partition(BLANK_LINE)[2] if block.startswith(b"HTTP/") else block
        )
        yield *header, digest(payload), None, payload
    elif fields["type"] == "revisit":
        yield *header, fields.get("payload-digest", "").removeprefix(
            "sha1:"
        ) or None, fields.get("refers-to"), None


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: Mapping, payload_digest: str, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {date} {payload_digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


ship_module_to_executors(__name__)
