"""Removal of repeated strings against a table of every string's first document."""

from __future__ import annotations

import hashlib
import random

import pytest

from sweepforge.llm import repeats


def slow_report(rows, length=50):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - length + 1):
            s = b[p:p + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if first[b[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abé d\0") for _ in range(n))
    passages = [text(n) for n in (40, 49, 50, 51, 80, 200, 700)]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 90)), rng.choice(passages)]) for _ in range(rng.randint(0, 6)))) for i in range(80)]
    rows += [(200, rows[5][1]), (201, rows[5][1]), (202, "a" * 3000), (203, "a" * 49), (204, "b" + "a" * 60), (205, None), (206, "")]
    rows += [(30, passages[5]), (30, passages[6] + "x"), (30, passages[6] + "x"), (-7, passages[4]), (207, "ab" * 400), (208, "ba" * 100)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("piece,shard", [(8 << 20, 4 << 20), (700, 1500)])
def test_removed_bytes_match_every_string(spark, monkeypatch, piece, shard):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "SHARD", shard)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int").repartition(3)
    out = repeats.repeats_report(docs).collect()
    assert sorted(tuple(r)[:5] for r in out) == slow_report(rows)


def test_cut_documents(spark):
    passage = "Ä passage that is certainly much longer than the fifty bytes that count. "
    docs = spark.createDataFrame([(1, passage, "a"), (2, "New: " + passage + "End", None), (3, passage, "b"), (None, None, "c")], "doc_id long, text string, kept string")
    out = repeats.without_repeats(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, None), (1, passage), (2, "New: End")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
