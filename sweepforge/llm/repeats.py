"""Remove long strings that repeat across documents, by prefix-free parsing.

A document is cut into phrases at the triggers of a rolling hash: the trigger of
a string is the part of it with the smallest hash. Neighbouring phrases overlap
by one byte less than the match length, so every string of that length lies in
exactly one phrase, and equal strings lie in phrases with equal triggers.
Only triggers that occur in two documents or more can hold a repeat, so the
triggers alone are compared first. Phrases with a shared trigger are then dealt
into shards by it, where

* the dictionary holds each distinct phrase once,
* the parse lists the documents in which each phrase occurs, and
* the dictionary's suffix array, cut off at the match length, brings equal
  strings together. With the parse it gives the first document of each string.

A string is a repeat in every document but those with the smallest id that hold
it. Equal phrases within one bucket of documents are settled before the shuffle.

Defined cases: a null text is empty; texts shorter than the match length stay
whole; documents with equal ids do not remove from each other, and equal rows get
equal results. Only the named columns are read. A null id sorts first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepforge.session import ship_package

LENGTH = 50
TRIGGER = 16
#: Strings parsed at a time, and text bytes per shard and per bucket of documents.
PIECE, SHARD = 1 << 18, 4 << 20
LEVEL = 3
FIRST = np.iinfo(np.int64).min
#: Fields of a packed bucket of texts: ids, tags, text hashes, sizes, letters and carried columns.
TEXTS = (np.int64,) * 4 + (np.uint8,) * 2
BASE = 0x9E3779B97F4A7C15


def _pack(*arrays: np.ndarray) -> bytes:
    head = np.array([len(arrays), *(a.nbytes for a in arrays)], np.int64).tobytes()
    return zstandard.compress(head + b"".join(a.tobytes() for a in arrays), LEVEL)


def _unpack(blobs: list[bytes], *kinds: type) -> list[np.ndarray]:
    """The arrays of all blobs, joined field by field."""
    fields: list[list[np.ndarray]] = [[np.empty(0, k)] for k in kinds]
    for blob in blobs:
        raw = zstandard.decompress(blob)
        at = 8 * (len(kinds) + 1)
        for field, kind, n in zip(fields, kinds, np.frombuffer(raw, np.int64, len(kinds), 8)):
            field.append(np.frombuffer(raw, kind, n // np.dtype(kind).itemsize, at))
            at += n
    return [np.concatenate(f) for f in fields]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``[start, start + count)``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


LETTERS = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    x = np.full(n, base, np.uint64)
    x[0] = 1
    return np.multiply.accumulate(x)


def _digests(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each range of ``data``."""
    room = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * _powers(BASE, room)[:len(data)], out=sums[1:])
    return _mix((sums[first + size] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), room)[first])


def _cut(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the strings of ``data`` that are ``valid``: see ``cut_phrases``."""
    eight = np.ndarray(len(data) - 7, "<u8", data, 0, 1).astype(np.uint64)
    values = _mix(eight[:len(data) - TRIGGER + 1] * np.uint64(BASE) ^ _mix(eight[TRIGGER - 8:]))
    least = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    width, span = length - TRIGGER + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(valid)], least[width - span:width - span + len(valid)])
    # Equal triggers side by side, as in a run of one letter, stay in one phrase.
    own = least >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (valid[1:] != valid[:-1])])
    count = np.diff(np.r_[first, len(valid)])
    first, count = first[valid[first]], count[valid[first]]
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return first, count, place - first, values[place]


def cut_phrases(data: np.ndarray, stops: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Phrases of the documents that end at ``stops`` in ``data``.

    Gives each phrase's first string, number of strings, place of the trigger
    and hash of the trigger. Works through the text piece by piece; a phrase may
    be cut in two between pieces.
    """
    found = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    for at in range(0, len(data) - length + 1, PIECE):
        n = min(PIECE, len(data) - length + 1 - at)
        near = stops[np.searchsorted(stops, at, "right"):np.searchsorted(stops, at + n + length)] - at
        over = np.zeros(n + 1, np.int32)  # strings that reach over the end of a document are none
        np.add.at(over, np.clip(near - length + 1, 0, n), 1)
        np.add.at(over, np.clip(near, 0, n), -1)
        first, *rest = _cut(data[at:at + n + length - 1], np.cumsum(over[:-1]) == 0, length)
        found.append((first + at, *rest))
    return tuple(np.concatenate(x) for x in zip(*found))


def _parts(number: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each value of ``number``, in order."""
    order = np.argsort(number, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        if len(part):
            yield int(number[part[0]]), part


def _shard(trigger: np.ndarray, shards: int) -> np.ndarray:
    return (_mix(trigger) % np.uint64(shards)).astype(np.int64)


def list_triggers(data: np.ndarray, offsets: np.ndarray, bucket: np.ndarray, shards: int, length: int) -> Iterator[tuple[int, bytes]]:
    """Per shard the triggers of some documents, each with the buckets it occurs in and whether in several documents."""
    first, _, _, trigger = cut_phrases(data, offsets[1:], length)
    if not len(first):
        return
    doc = np.searchsorted(offsets, first, "right") - 1
    order = np.lexsort((bucket[doc], trigger))
    trigger, doc = trigger[order], doc[order]
    group = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
    several = np.repeat(np.minimum.reduceat(doc, group) != np.maximum.reduceat(doc, group), np.diff(np.r_[group, len(doc)]))
    where = bucket[doc]
    one = np.r_[True, (trigger[1:] != trigger[:-1]) | (where[1:] != where[:-1])]
    trigger, where, several = trigger[one], where[one], several[one]
    for shard, p in _parts(_shard(trigger, shards)):
        yield shard, _pack(np.diff(trigger[p], prepend=np.uint64(0)), where[p].astype(np.uint32), several[p])


def shared_triggers(blobs: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Per bucket the triggers that other documents have as well."""
    pieces = [_unpack([b], np.uint64, np.uint32, np.bool_) for b in blobs]
    trigger, where, several = (np.concatenate(x) for x in zip(*((np.cumsum(t, dtype=np.uint64), w, k) for t, w, k in pieces)))
    order = np.argsort(trigger, kind="stable")
    trigger, where, several = trigger[order], where[order].astype(np.int64), several[order]
    same = trigger[1:] == trigger[:-1]
    shared = several | np.r_[False, same] | np.r_[same, False]
    trigger, where = trigger[shared], where[shared]
    for bucket, p in _parts(where):
        yield bucket, _pack(np.diff(trigger[p], prepend=np.uint64(0)))


def deal_phrases(data: np.ndarray, begins: np.ndarray, ids: np.ndarray, tags: np.ndarray, shared: np.ndarray,
                 shards: int, length: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Rows ``shard, phrases, repeats`` for the phrases with ``shared`` triggers of one bucket of documents."""
    first, count, place, trigger = cut_phrases(data, begins[1:], length)
    chosen = shared[np.minimum(np.searchsorted(shared, trigger), len(shared) - 1)] == trigger if len(shared) else np.zeros(len(first), bool)
    if not chosen.any():
        return
    first, count, place, trigger = (x[chosen] for x in (first, count, place, trigger))
    doc = np.searchsorted(begins, first, "right") - 1
    size = count + length - 1
    letters = data[_spread(first, size)]
    begin = np.cumsum(size) - size
    # The same phrase in a later document of this bucket is a repeat already.
    digest = _digests(letters, begin, size)
    order = np.lexsort((ids[doc], size, digest, trigger))
    equal = np.r_[False, np.all([x[order][1:] == x[order][:-1] for x in (trigger, digest, size)], axis=0)]
    head = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    later = np.zeros(len(order), bool)
    later[order] = ids[doc[order]] > ids[doc[order[head]]]
    at = first - begins[doc]
    shard = np.where(later, doc % shards, _shard(trigger, shards))
    for number, part in _parts(shard):
        new, old = part[~later[part]], part[later[part]]
        yield (number, _pack(np.diff(ids[doc[new]], prepend=0), tags[doc[new]], at[new], count[new].astype(np.uint32),
                             place[new].astype(np.uint32), letters[_spread(begin[new], size[new])]),
               _pack(ids[doc[old]], tags[doc[old]], at[old], size[old]))


def _sort_strings(letters: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array at ``starts``, cut off at ``length`` bytes, and where a new string begins in it."""
    strings = np.ndarray(len(letters) - length + 1, f"V{length}", letters, 0, 1)[starts].view(f"S{length}")
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    return order, np.r_[True, ranked[1:] != ranked[:-1]]


def find_repeats(blobs: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``ids, tags, start, size`` of the repeats among the phrases of one shard."""
    pieces = [_unpack([b], np.int64, np.int64, np.int64, np.uint32, np.uint32, np.uint8) for b in blobs]
    ids, tags, at, count, place, letters = (np.concatenate(x) for x in zip(*(
        (np.cumsum(p[0]), *p[1:3], *(x.astype(np.int64) for x in p[3:5]), p[5]) for p in pieces)))
    size = count + length - 1
    first = np.cumsum(size) - size
    if not len(first):
        return (np.empty(0, np.int64),) * 4
    # Dictionary: one entry for equal phrases, with the first document that the parse has for it.
    digest = _digests(letters, first, size)
    order = np.lexsort((ids, size, digest))
    fresh = np.r_[True, (digest[order][1:] != digest[order][:-1]) | (size[order][1:] != size[order][:-1])]
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(fresh) - 1
    heads = order[fresh]
    # First document of every string of the dictionary.
    strings = _spread(first[heads], count[heads])
    ranked, begins = _sort_strings(letters, strings, length)
    owner = np.repeat(ids[heads], count[heads])
    earliest = np.empty(len(strings), np.int64)
    groups = np.flatnonzero(begins)
    earliest[ranked] = np.repeat(np.minimum.reduceat(owner[ranked], groups), np.diff(np.r_[groups, len(ranked)]))
    # Back to the parse: runs of strings that began in an earlier document.
    offset = np.cumsum(count[heads]) - count[heads]
    repeat = earliest[_spread(offset[entry], count)] < np.repeat(ids, count)
    phrase = np.repeat(np.arange(len(ids)), count)
    edge = np.r_[True, phrase[1:] != phrase[:-1]]
    start = np.flatnonzero(repeat & (edge | np.r_[True, ~repeat[:-1]]))
    stop = np.flatnonzero(repeat & np.r_[edge[1:] | ~repeat[1:], True])
    of = phrase[start]
    return ids[of], tags[of], at[of] + start - (np.cumsum(count) - count)[of], stop - start + length


def _buckets(ids: np.ndarray, tags: np.ndarray, buckets: int) -> np.ndarray:
    return (_mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + tags.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the column ``text`` and its offsets."""
    text = batch.column("text").cast(pa.large_binary())
    text = pa.concat_arrays([text]) if text.offset else text
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
    return np.frombuffer(text.buffers()[2] or b"", np.uint8), offsets


def _write(table: pa.Table) -> np.ndarray:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return np.frombuffer(sink.getvalue(), np.uint8)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, n_bytes, n_removed, n_spans, kept_sha256, kept, spans``.

    ``kept`` is the text of the remaining bytes, without characters that lost
    some of theirs; ``spans`` has the removed runs as alternating start and end.
    The columns ``carry`` of ``docs`` travel with the text and come back as
    ``carried_0``, ``carried_1`` and so on.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(FIRST)).alias("id"),
                       F.xxhash64(F.col(text)).alias("tag"), F.coalesce(text, F.lit("")).alias("text"),
                       *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)])
    carried = rows.columns[3:]
    size, twins = rows.groupBy("id").agg(F.sum(F.octet_length("text")).alias("size"), F.min("tag").alias("a"), F.max("tag").alias("b")) \
        .agg(F.sum("size"), F.count(F.when(F.col("a") != F.col("b"), 1))).first()
    shards = (size or 0) // SHARD + 1
    # Text hashes are only carried along where one id has several texts.
    rows = rows.withColumn("own", F.col("tag") if twins else F.lit(0).cast("long"))

    def table(names: str, *columns: list) -> pa.Table:
        kinds = [pa.int64()] + [pa.binary()] * (len(columns) - 1)
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names.split(), columns, kinds)})

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _texts(batch)
            bucket = _buckets(*(batch.column(c).to_numpy() for c in ("id", "own")), shards)
            out = [*list_triggers(data, offsets, bucket, shards, length)]
            yield from table("shard triggers", [s for s, _ in out], [t for _, t in out]).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        out = [*shared_triggers(group.column("triggers").to_pylist())]
        return table("bucket texts found", [b for b, _ in out], [None] * len(out), [t for _, t in out])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _texts(batch)
            ids, own, tag = (batch.column(c).to_numpy() for c in ("id", "own", "tag"))
            size = np.diff(offsets)
            rest = pa.table({c: batch.column(c) for c in carried})
            out = [(b, _pack(ids[p], own[p], tag[p], size[p], data[_spread(offsets[p], size[p])],
                             _write(rest.take(p)) if carried else np.empty(0, np.uint8))) for b, p in _parts(_buckets(ids, own, shards))]
            yield from table("bucket texts found", [b for b, _ in out], [t for _, t in out], [None] * len(out)).to_batches()

    def parse(group: pa.Table) -> pa.Table:
        ids, own, _, size, letters, _ = _unpack(group.column("texts").drop_null().to_pylist(), *TEXTS)
        lists = [np.cumsum(_unpack([b], np.uint64)[0], dtype=np.uint64) for b in group.column("found").drop_null().to_pylist()]
        shared = np.sort(np.concatenate([np.empty(0, np.uint64), *lists]))
        out = [*deal_phrases(letters, np.r_[0, np.cumsum(size)], ids, own, shared, shards, length)]
        return table("shard phrases repeats", *([r[i] for r in out] for i in range(3)))

    def search(group: pa.Table) -> pa.Table:
        found = find_repeats(group.column("phrases").to_pylist(), length)
        known = _unpack(group.column("repeats").to_pylist(), *[np.int64] * 4)
        ids, tags, start, size = (np.concatenate(x) for x in zip(found, known))
        out = [(b, _pack(ids[p], tags[p], start[p], size[p])) for b, p in _parts(_buckets(ids, tags, shards))]
        return table("bucket texts found", [b for b, _ in out], [None] * len(out), [r for _, r in out])

    def remove(group: pa.Table) -> pa.Table:
        blobs = lambda name: group.column(name).drop_null().to_pylist()
        pieces = [_unpack([b], *TEXTS) for b in blobs("texts")] or [_unpack([], *TEXTS)]
        ids, own, tag, size, letters = (np.concatenate(x) for x in [*zip(*pieces)][:5])
        rest = pa.concat_tables([pa.ipc.open_stream(pa.py_buffer(x[5].tobytes())).read_all() for x in pieces if len(x[5])]) if carried and len(ids) else None
        r_ids, r_own, r_start, r_size = _unpack(blobs("found"), *[np.int64] * 4)
        order = np.lexsort((r_start, r_own, r_ids))
        r_ids, r_own, r_start, r_stop = r_ids[order], r_own[order], r_start[order], (r_start + r_size)[order]
        edge = np.flatnonzero(np.r_[True, (r_ids[1:] != r_ids[:-1]) | (r_own[1:] != r_own[:-1]), True]) if len(order) else np.zeros(1, int)
        where = {(i, o): (a, b) for i, o, a, b in zip(r_ids[edge[:-1]].tolist(), r_own[edge[:-1]].tolist(), edge[:-1].tolist(), edge[1:].tolist())}
        out, at = [], 0
        for i, o, t, n in zip(ids.tolist(), own.tolist(), tag.tolist(), size.tolist()):
            a, b = where.get((i, o), (0, 0))
            start, upto = r_start[a:b], np.maximum.accumulate(r_stop[a:b])
            fresh = np.r_[True, start[1:] > upto[:-1]] if b > a else np.empty(0, bool)
            begins, ends = start[fresh], upto[np.r_[fresh[1:], True]] if b > a else upto
            bounds = np.stack([begins, ends], 1).ravel()
            body = letters[at:at + n]
            kept = b"".join(body[x:y].tobytes() for x, y in zip([0, *ends.tolist()], [*begins.tolist(), n]))
            out.append((i, t, n, n - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"), bounds.tolist()))
            at += n
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()))
        names = ("id", "text_hash", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans")
        made = {n: pa.array([r[k] for r in out], t) for k, (n, t) in enumerate(zip(names, kinds))}
        return pa.table(made | {c: rest.column(c) for c in carried} if rest is not None else made)

    by_bucket = "bucket long, texts binary, found binary"
    texts = rows.mapInArrow(deal, by_bucket)
    shared = (rows.select("id", "own", "text").mapInArrow(outline, "shard long, triggers binary")
              .groupBy("shard").applyInArrow(compare, by_bucket))
    repeats = (texts.unionByName(shared).groupBy("bucket").applyInArrow(parse, "shard long, phrases binary, repeats binary")
               .groupBy("shard").applyInArrow(search, by_bucket))
    done = texts.unionByName(repeats).groupBy("bucket").applyInArrow(
        remove, "id long, text_hash long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string, spans array<long>"
        + "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in carried))
    return done.select(F.when(F.col("id") != FIRST, F.col("id")).cast(id_type).alias("doc_id"), *done.columns[1:])


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document how many bytes repeat earlier documents, and a digest of the rest."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeats cut from ``text``; rows of which nothing is left are dropped."""
    others = tuple(c for c in docs.columns if c != text)
    done = remove_repeats(docs, key, text, length, others)
    # A null text comes back as an empty one with the hash of null.
    cut = F.when(F.col("text_hash") != F.xxhash64(F.lit(None).cast("string")), F.col("kept"))
    back = {c: F.col(f"carried_{i}") for i, c in enumerate(others)} | {text: cut}
    return (done.where((F.col("n_removed") == 0) | (F.length("kept") > 0))
            .select(*[back[c].alias(c) for c in docs.columns]))
