"""Serialization and parsing of WARC 1.1 records (ISO 28500), and executor-side file I/O."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

PAGE_ID_HEADER = "X-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "X-Refers-To-Page-ID"
RECORD_END = b"\r\n\r\n"
BUFFER_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length: *(\d{1,18})", re.IGNORECASE)
_INTEGER_PATTERN = re.compile("-?[0-9]{1,19}")
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record without payload if it has an ``original``."""
    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID_HEADER: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"WARC/1.1\r\n%b\r\n%b%b" % (header.encode(), block, RECORD_END)


def read_record_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lower-case name, or None at end of stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with its version")
    raw_header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw_header += line
        if not line or len(raw_header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
        if name and line[:1] in b" \t":
            fields[name] += " " + line.decode(errors="replace").strip()
        else:
            raw_name, _, value = line.decode(errors="replace").partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    length = _parse_int64(fields.get("content-length", ""))
    if length is None or length < 0:
        raise CorruptArchiveError("a record has no length")
    return bytes(raw_header + line), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in bounded chunks. It is length-delimited, so it may itself look like a record."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, BUFFER_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than its header says")
        remaining -= len(chunk)
        yield chunk


def parse_record(fields: dict[str, str], block: bytes) -> dict:
    """Parse a record into a row.

    Size and digest are computed from the payload. For a revisit, they come from its headers and describe the original.
    """
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(RECORD_END)
    if fields.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        size = length_match and int(length_match[1])
        digest = digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _parse_int64(fields.get(PAGE_ID_HEADER.lower(), "")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_int64(fields.get(REFERS_TO_PAGE_ID_HEADER.lower(), "")),
    }


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to an Arrow file system and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


@dataclass
class StagedFile:
    """A file being written to a unique hidden path. It is renamed to ``name`` once complete."""

    stream: BinaryIO
    name: str


@contextmanager
def new_file(folder: str, name: str = "") -> Iterator[StagedFile]:
    """Write to a temporary file and rename it on success, so readers and other task attempts never see partial data."""
    filesystem, fs_path = locate(folder)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        staged_file = StagedFile(stream, name)
        yield staged_file
    filesystem.move(temp_path, f"{fs_path}/{staged_file.name}")


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if _INTEGER_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )
