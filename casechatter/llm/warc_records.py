"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500), with headers derived from the page."""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_UNKNOWN_URL = "about:blank"


class Capture(NamedTuple):
    """The unique key of a record. ``repeat`` is a sequence number that distinguishes otherwise identical records."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self.page_id} {self.payload_digest} {self.repeat} {self.url!a}').urn}>"

    @property
    def target_uri(self) -> str:
        """The URL with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else _UNKNOWN_URL


class Record(NamedTuple):
    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(
    capture: Capture, payload: bytes, warc_date: str, original: Capture | None = None
) -> bytes:
    """Serialize a response record, or a revisit of ``original``, which keeps the HTTP headers but omits the payload."""
    block = b"%s%d%s%s" % (
        _HTTP_HEADER_PREFIX,
        len(payload),
        _BLANK_LINE,
        b"" if original else payload,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINE, warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records written by ``format_record``. Raises ``ValueError`` on invalid framing or a digest mismatch."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise ValueError("A record does not start with the WARC version")
        fields = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or fields["WARC-Block-Digest"] != f"sha256:{sha256(block).hexdigest()}"
            or (
                is_response
                and fields["WARC-Payload-Digest"]
                != f"sha256:{sha256(payload).hexdigest()}"
            )
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        yield Record(
            page_id=page_id,
            url=fields["WARC-Target-URI"],
            record_type=fields["WARC-Type"],
            record_id=fields["WARC-Record-ID"],
            refers_to=refers_to,
            payload_bytes=int(http_header.removeprefix(_HTTP_HEADER_PREFIX)),
            payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            payload=payload if is_response else None,
        )
