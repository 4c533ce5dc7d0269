"""Derived records of a web archive.

Every response record yields a metadata record, which describes the capture, and a
conversion record, which holds the page's text. Both refer to the response's record
id, and keep its target, date, header fields and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.llm.common import in_parts

FIELDS = ["record_id", "target_uri", "date", "http_header", "payload"]
RECORD = [
    ("warc_type", pa.string()),
    ("record_id", pa.string()),
    ("refers_to", pa.string()),
    ("target_uri", pa.string()),
    ("date", pa.string()),
    ("content_type", pa.string()),
    ("source_headers", pa.map_(pa.string(), pa.string())),
    ("source_digest", pa.string()),
    ("block_digest", pa.string()),
    ("content_length", pa.int64()),
    ("block", pa.binary()),
]
SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string,
source_headers map<string,string>, source_digest string, block_digest string, content_length long, block binary"""

#: Elements whose content isn't text, and those that end a line. A tag that isn't closed
#: reaches to the end of the page, as in browsers, so no part of a page is read twice.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|hr)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*(?:>|\Z)")
TITLE = re.compile(r"<title[^>]*(?:>(.*?)(</title|\Z)|\Z)", re.I | re.S)
CHARSET = re.compile(r"charset=[\"']?([\w.-]+)", re.I)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives label blocks and payloads."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def header_fields(head: str) -> dict[str, str]:
    """Header fields by lower-case name; repeated fields are joined with commas."""
    fields: dict[str, str] = {}
    for line in head.splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon and name.strip():
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def decoded(payload: bytes, content_type: str) -> str:
    """The payload as text, in the charset of its header or of its first bytes, else UTF-8."""
    found = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("ascii", "ignore"))
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """Visible text, one line per block, with single spaces."""
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derived_records(record_id: str | None, target_uri: str | None, date: str | None, head: str | None, payload: bytes | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    payload = payload or b""
    fields = header_fields(head or "")
    content_type = fields.get("content-type", "")
    source_digest = digest(payload)
    # pages without a type are taken for HTML; other types have no text to convert
    page = decoded(payload, content_type)
    kind = content_type.partition(";")[0].strip().lower()
    text = plain_text(page) if kind in ("", "text/html", "application/xhtml+xml") else page if kind.startswith("text/") else ""
    title = TITLE.search(page) if kind != "text/plain" else None
    status = (head or "").partition("\n")[0].split()
    about = {
        "status": status[1] if len(status) > 1 else None,
        "title": " ".join(html.unescape(title[1]).split()) if title and title[2] else None,
        "payload-length": len(payload),
        "text-length": len(text),
    }
    for warc_type, kind, block in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()),
        ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")),
    ):
        # the same response always gets the same ids, so a repeated task adds nothing new
        new_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {record_id} {target_uri} {source_digest}')}>"
        yield (warc_type, new_id, record_id, target_uri, date, kind, list(fields.items()), source_digest, digest(block), len(block), block)


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(RECORD)
    for batch in in_parts(batches):
        rows = [row for fields in zip(*(batch[f].to_pylist() for f in FIELDS), strict=True) for row in derived_records(*fields)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response, without a shuffle.

    ``responses`` holds ``record_id, target_uri, date, http_header`` (strings; the
    header block with its status line) and ``payload`` (bytes). NULL payloads count
    as empty, other NULLs stay NULL. Repeated responses yield repeated records.
    """
    return responses.select(*FIELDS).mapInArrow(_derive, SCHEMA)


def archive_bytes(record: dict) -> bytes:
    """One derived record in the archive's file format, ready to be appended to a file.

    The source's payload digest and header fields stand in fields of their own.
    """
    names = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest",
        "WARC-Source-Payload-Digest": "source_digest",
        "Content-Type": "content_type",
        "Content-Length": "content_length",
    }
    head = "".join(f"{name}: {record[key]}\r\n" for name, key in names.items() if record[key] is not None)
    head += "".join(f"WARC-Source-Header: {name}: {value}\r\n" for name, value in dict(record["source_headers"] or {}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + record["block"] + b"\r\n\r\n"
