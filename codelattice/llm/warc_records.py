"""Encode and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC specification.
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"


class Page(NamedTuple):
    """A page to archive. For a duplicate payload, the ``original_*`` fields identify the earlier page."""

    page_id: int
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A parsed record. For a revisit, the size and digest describe the original payload."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str | None
    payload: bytes | None


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _fields(fields: Mapping[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _encode_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        (VERSION, _LINE_END, _fields(fields), _LINE_END, block, _BLANK_LINE)
    )
    return zlib.compress(record, wbits=16 + zlib.MAX_WBITS)


def encode_warcinfo_record(file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, _fields({"software": "codelattice", "format": "WARC File Format 1.1"})
    )


def encode_page_record(page: Page, date: str) -> bytes:
    """Encode a page deterministically as a response record, or a revisit record without the payload."""
    digest = _digest(page.payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    http_header = b"HTTP/1.1 200 OK" + _LINE_END + _fields(http_fields) + _LINE_END
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(f"{page.page_id} {digest} {date}"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.page_id, page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": HTTP_RESPONSE,
    }
    if page.original_id is None:
        return _encode_record(fields, http_header + page.payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{page.original_id} {digest} {date}"),
        "WARC-Refers-To-Target-URI": _target_uri(page.original_id, page.original_url),
        "WARC-Refers-To-Date": date,
    }
    return _encode_record(fields | revisit_fields, http_header)


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    if fields.get(field_name, "").startswith("sha256:") and fields[
        field_name
    ] != _digest(data):
        raise ValueError(
            f"{field_name} of record {fields['warc-record-id']} does not match its content"
        )


def _parse_page_record(fields: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] == "response":
        _verify_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
    else:
        payload = None
        size = int(_parse_fields(http_header.split(_LINE_END)).get("content-length", 0))
    return Record(
        fields["warc-record-id"],
        fields["warc-type"],
        int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        fields.get("warc-target-uri"),
        fields["warc-date"],
        fields.get("warc-refers-to"),
        size,
        fields.get("warc-payload-digest", "").partition(":")[2] or None,
        payload,
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from an uncompressed stream, raising on truncated or corrupt records."""
    while version := stream.readline():
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = _parse_fields(header_lines)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"expected the head of a record, found {version[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"record {fields['warc-record-id']} does not end where it should"
            )
        _verify_digest(fields, "warc-block-digest", block)
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(fields, block)
