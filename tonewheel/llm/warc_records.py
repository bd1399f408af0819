"""Build and parse WARC 1.1 records. Headers derive from the page, so reruns are byte-identical."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"


class Page(NamedTuple):
    """The fields that identify a page's WARC record."""

    page_id: int | None
    url: str | None
    digest: bytes

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id} {self.target} {self.digest.hex()}")

    @property
    def target(self) -> str:
        """Return the header-safe URL, with whitespace and control characters percent-encoded."""
        if self.url is None:
            return UNKNOWN_URI
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url)


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: tonewheel\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, size: int, payload: bytes, original: Page | None, date: str
) -> bytes:
    """Build a response record with ``payload``, or a revisit record referring to ``original``."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": _format_digest(page.digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if page.page_id is not None:
        headers["Page-ID"] = page.page_id
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    return _build_record(
        headers, _format_headers("HTTP/1.1 200 OK", http_headers) + payload
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Parse the responses and revisits built by :func:`build_page_record`, verifying digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        headers = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]) + 4)[:-4]
        if headers["WARC-Block-Digest"] != _format_digest(
            hashlib.sha256(block).digest()
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digest"
            )
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha256:"))
    is_response = headers["WARC-Type"] == "response"
    target_uri = headers["WARC-Target-URI"]
    if is_response and hashlib.sha256(payload).digest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": None if target_uri == UNKNOWN_URI else target_uri,
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest.hex(),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_digest(digest: bytes) -> str:
    return "sha256:" + base64.b32encode(digest).decode()


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _build_record(headers: dict, block: bytes) -> bytes:
    digest = _format_digest(hashlib.sha256(block).digest())
    fields = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"
