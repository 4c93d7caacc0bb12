"""Derive metadata and plain-text records from archived web responses.

Each WARC ``response`` record gives a ``metadata`` record, with what its headers
and markup say as JSON, and a ``conversion`` record with its text. Both name the
response in ``WARC-Refers-To`` and keep its address and date; the conversion also
names its metadata record. Record ids are name-based UUIDs, so a second run gives
the same ids. Digests are SHA-1 in Base32, as archives write them.

Defined cases: a response without a header part is all body; null and empty
bodies give an empty conversion; bytes that do not fit the declared character set
are replaced; what is not text (an image, say, or a body in an unknown encoding) gets a
metadata record only. Chunked and compressed bodies are decoded; digests are of the payload as
stored. Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html as entities
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepforge.session import ship_package

# What is not closed goes on to the end, as in a browser. A "<" before anything but a name, "/", "!" or "?" is text.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
HEAD, AFTER_HEAD = re.compile(r"<head\b", re.I), re.compile(r"</head\s*>|(?=<body\b)", re.I)
BREAK = re.compile(r"</?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|aside|blockquote|pre|form|br)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title|\Z)", re.S | re.I)
ANCHOR = re.compile(r"<a\s[^>]*(?:>|\Z)", re.I)
LINK = re.compile(r"\shref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
FIELDS = ("record_id", "record_type", "refers_to", "target_uri", "date", "content_type", "payload_digest", "block_digest", "content_length", "headers", "block")
SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, content_type string, "
          "payload_digest string, block_digest string, content_length long, headers map<string,string>, block string")


def digest(data: bytes) -> str:
    """``sha1:`` with the Base32 digest."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(http: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, gap, body = http.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return "", [], http
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:  # a folded line goes on with the one before
            headers[-1] = (headers[-1][0], headers[-1][1] + " " + line.strip())
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return status, headers, body


def _unchunked(body: bytes) -> bytes:
    """The data of a body sent in chunks, each with its length in hexadecimal in front."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts else body


def _unpacked(coding: str, body: bytes) -> bytes | None:
    """A decompressed body; None for unknown codings. Archives also keep bodies that are unpacked already."""
    if coding in ("", "identity"):
        return body
    if coding not in ("gzip", "x-gzip", "deflate", "zstd"):
        return None
    starts = [zstandard.ZstdDecompressor().decompressobj] if coding == "zstd" else [lambda: zlib.decompressobj(47), lambda: zlib.decompressobj(-15)][:1 + (coding == "deflate")]
    for start in starts:
        try:
            return start().decompress(body)
        except (zlib.error, zstandard.ZstdError):
            continue
    return body


def content(headers: dict[str, str], body: bytes) -> bytes | None:
    """What a body holds once its transfer and content encodings are undone."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
        if body is not None:
            body = _unpacked(coding.strip(), body)
    return body


def plain_text(html: str) -> str:
    """Text of a page, a line for each block."""
    if start := HEAD.search(html):
        end = AFTER_HEAD.search(html, start.end())
        html = html[:start.start()] + html[end.end():] if end else html
    text = entities.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub("", html))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def _record(kind: str, source: tuple[str, str, str], content_type: str, block: str, payload: str, extra: dict[str, str]) -> tuple:
    refers_to, uri, date = source
    data = block.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": uri, "WARC-Date": date,
               "Content-Type": content_type, "Content-Length": str(len(data)), "WARC-Block-Digest": digest(data)} | extra
    return (record_id, kind, refers_to, uri, date, content_type, payload, headers["WARC-Block-Digest"], len(data),
            [(k, v) for k, v in headers.items() if v is not None], block)


def derive(record_id: str, uri: str, date: str, http: bytes | None) -> Iterator[tuple]:
    """The metadata record of a response and, if it is text, its conversion."""
    status, headers, body = split_response(http or b"")
    by_name = {k.lower(): v for k, v in headers}
    kind = by_name.get("content-type", "text/html")
    data = content(by_name, body)
    charset = CHARSET.search(kind) or CHARSET.search((data or b"")[:1024].decode("latin-1"))
    try:
        page = (data or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = (data or b"").decode("utf-8", "replace")
    is_text = data is not None and kind.lower().startswith(("text/", "application/xhtml"))
    is_html = is_text and "html" in kind.lower()
    payload = digest(body)
    title = TITLE.search(page) if is_html else None
    about = {"status": status, "headers": headers, "payload-digest": payload, "payload-length": len(body),
             "title": " ".join(entities.unescape(title[1]).split()) if title else None,
             "links": [entities.unescape(link[1]) for a in ANCHOR.finditer(page) if (link := LINK.search(a[0]))] if is_html else []}
    source = (record_id, uri, date)
    meta = _record("metadata", source, "application/json", json.dumps(about, ensure_ascii=False), payload, {})
    yield meta
    if is_text:
        text = plain_text(page) if is_html else page
        yield _record("conversion", source, "text/plain; charset=utf-8", text, payload, {"WARC-Concurrent-To": meta[0], "WARC-Source-Payload-Digest": payload})


def derive_records(responses: DataFrame) -> DataFrame:
    """Derived records of a table ``record_id, target_uri, date, http`` of response records."""
    ship_package(responses.sparkSession)
    kinds = [pa.string()] * 8 + [pa.int64(), pa.map_(pa.string(), pa.string()), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [r for source in zip(*(b.column(c).to_pylist() for c in ("record_id", "target_uri", "date", "http"))) for r in derive(*source)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], list(FIELDS))

    chosen = responses.select("record_id", "target_uri", "date", F.col("http").cast("binary").alias("http"))
    return chosen.mapInArrow(run, SCHEMA)
