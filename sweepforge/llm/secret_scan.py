"""Find passwords, tokens and keys in texts, also where they are encoded.

A worklist starts with the text itself. Every layer is searched for secrets, and whatever in it
is URL-encoded, written as character escapes, Base64 or compressed gives further layers, until
nothing new appears. Each layer knows which part of the one around it every character comes
from, so a find is reported where it stands in the original text. A layer whose text was seen
at the same place before is not opened again, so data that unpacks to itself ends too.

Defined cases: null and empty texts hold no secrets; repeated rows each get their result; encoded
data that is neither text nor compressed text is left alone; a document whose layers exceed
``MOST_DECODED`` bytes (an archive made to expand without end) is searched up to there and has
``complete`` false. Other columns are not looked at.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sweepforge.session import ship_package

#: Kinds of secrets in the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\u([0-9a-fA-F]{4})|\\u\{([0-9a-fA-F]{1,6})\}|\\U([0-9a-fA-F]{8})"
                    r"|\\x([0-9a-fA-F]{2})|&#[xX]([0-9a-fA-F]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
#: Mail and key files have lines of 60 to 76 characters.
LINES = re.compile(r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}")
COMPRESSED = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor))
#: Bytes of decoded layers that are searched per document at most.
MOST_DECODED = 64 << 20
ROWS = 200

Place = Callable[[int, int], tuple[int, int]]


class Layer(NamedTuple):
    """A decoded text, the layer it comes from, and how its spans lie in that one."""

    text: str
    outer: Layer | None = None
    place: Place | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The part of the original text that a span was decoded from."""
        layer = self
        while layer.outer is not None:
            start, end = layer.place(start, end)
            layer = layer.outer
        return start, end


def find(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of every plain secret."""
    low = text.lower()
    if any(name in low for name in NAMES):
        yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8)
    yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text))
    yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


def _spliced(text: str, codes: Iterator[tuple[int, str, int]]) -> tuple[str, Place]:
    """``text`` with codes replaced; a code is its start, what it stands for, and its length per character."""
    parts, at, starts, widths, done, length = [], [0], [0], [1], 0, 0
    for start, value, width in codes:
        parts += [text[done:start], value]
        length += start - done
        done = start + width * len(value)
        for here, there, w in ((length, start, width), (length + len(value), done, 1)):
            at.append(here)
            starts.append(there)
            widths.append(w)
        length += len(value)
    parts.append(text[done:])

    def place(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(at, start) - 1, bisect_right(at, end - 1) - 1
        return starts[i] + (start - at[i]) * widths[i], starts[j] + (end - at[j]) * widths[j]

    return "".join(parts), place


def _percent_codes(text: str) -> Iterator[tuple[int, str, int]]:
    for m in PERCENT.finditer(text):
        data = bytes.fromhex(m[0].replace("%", ""))
        try:
            start = m.start()
            for part in re.findall(r"[\0-\x7f]+|[^\0-\x7f]", data.decode()):
                size = len(part.encode()) // len(part)
                yield start, part, 3 * size
                start += 3 * size * len(part)
        except UnicodeDecodeError:
            yield m.start(), data.decode("latin-1"), 3


def _escape_codes(text: str) -> Iterator[tuple[int, str, int]]:
    for m in ESCAPE.finditer(text):
        if m.lastindex is None:
            value = 0x10000 + ((int(m[0][2:6], 16) & 0x3FF) << 10) + (int(m[0][8:12], 16) & 0x3FF)
        else:
            value = int(m[m.lastindex], 10 if m.lastindex == 6 else 16)
        if value <= 0x10FFFF and not 0xD800 <= value < 0xE000:
            yield m.start(), chr(value), len(m[0])


def _as_text(data: bytes) -> str | None:
    """Bytes as UTF-8 or UTF-16 text, if they are readable text (it may end within a character)."""
    try:
        text = codecs.getincrementaldecoder("utf-16-le" if len(data) > 3 and not any(data[1::2]) else "utf-8")().decode(data)
    except UnicodeDecodeError:
        return None
    return text if text and re.sub(r"\s", "", text).isprintable() else None


def _unpacked(data: bytes, most: int) -> bytes | None:
    """Decompressed data, up to ``most`` bytes."""
    for magic, start in COMPRESSED:
        if data.startswith(magic):
            try:
                return start().decompress(data, most)
            except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
                return None
    return None


def _payload(data: bytes, whole: Place, exact: Place, most: int) -> tuple[str, Place] | None:
    """Text in some bytes. What was compressed lies in the ``whole`` of them, other text at its ``exact`` place."""
    place, seen = exact, set()
    while (inner := _unpacked(data, most)) is not None:
        if (key := hashlib.sha256(data).digest()) in seen:
            return None
        seen.add(key)
        data, place = inner, whole
    text = _as_text(data)
    return text and (text, place)


def _base64_runs(text: str) -> Iterator[re.Match[str]]:
    at = 0
    while run := BASE64.search(text, at):
        if 60 <= run.end() - run.start() <= 76:
            run = LINES.match(text, run.start()) or run
        yield run
        at = run.end()


def _base64_run(run: re.Match[str], most: int) -> tuple[str, Place] | None:
    code = re.sub(r"[\r\n=]", "", run[0]).replace("-", "+").replace("_", "/")
    code = code[:len(code) - (len(code) % 4 == 1)]
    try:
        data = base64.b64decode(code + "=" * (-len(code) % 4))
    except binascii.Error:
        return None
    wide = 2 if len(data) > 3 and not any(data[1::2]) else 0

    def exact(start: int, end: int) -> tuple[int, int]:
        text = data.decode("utf-16-le" if wide else "utf-8", "ignore")
        first, last = (wide * i or len(text[:i].encode()) for i in (start, end))
        kept = [i for i, c in enumerate(run[0]) if c not in "\r\n"]
        return run.start() + kept[first * 4 // 3], run.start() + kept[-(-last * 4 // 3) - 1] + 1

    return _payload(data, lambda start, end: run.span(), exact, most)


def unwrap(layer: Layer, most: int) -> Iterator[Layer]:
    """The layers encoded in one."""
    text = layer.text
    if "%" in text and PERCENT.search(text):
        yield Layer(*_nested(layer, _spliced(text, _percent_codes(text))))
        for run in PERCENT.finditer(text):
            data = bytes.fromhex(run[0].replace("%", ""))
            if any(data.startswith(magic) for magic, _ in COMPRESSED[:1] + COMPRESSED[2:]):
                inner = _payload(data, lambda start, end, run=run: run.span(), lambda start, end, run=run: run.span(), most)
                if inner:
                    yield Layer(*_nested(layer, inner))
    if ("\\" in text or "&#" in text) and ESCAPE.search(text):
        yield Layer(*_nested(layer, _spliced(text, _escape_codes(text))))
    for run in _base64_runs(text):
        inner = _base64_run(run, most)
        if inner:
            yield Layer(*_nested(layer, inner))


def _nested(outer: Layer, inner: tuple[str, Place]) -> tuple[str, Layer, Place]:
    return inner[0], outer, inner[1]


def scan(text: str, most: int = MOST_DECODED) -> tuple[set[tuple[int, int, int]], set[tuple[int, int, int]], int, bool]:
    """Plain finds, all finds (start, kind, end), layers searched, and whether all layers were."""
    plain = set(find(text))
    found, seen, layers, left = set(plain), set(), 1, most
    work = deque([Layer(text)])
    while work:
        outer = work.popleft()
        for layer in unwrap(outer, max(left, 1)):
            data = layer.text.encode("utf-8", "surrogatepass")
            left -= len(data)
            if left <= 0:
                return plain, found, layers, False
            key = (hashlib.sha256(data).digest(), layer.origin(0, len(layer.text)))
            if layer.text and key not in seen:
                seen.add(key)
                layers += 1
                for start, kind, end in find(layer.text):
                    first, last = layer.origin(start, end)
                    found.add((first, kind, last))
                work.append(layer)
    return plain, found, layers, True


def _joined(spans: set[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: plain secrets by kind, a digest of their places, and the places of all."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_layers", "complete"]
    types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.bool_()]

    def one(text: str | None) -> tuple:
        plain, found, layers, complete = scan(text or "")
        counts = [sum(k == i for _, k, _ in plain) for i in range(len(KINDS))]
        return *counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(found), layers, complete

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                rows = [one(t.as_py()) for t in b.column("text")]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_layers long, complete boolean")
