"""Sketch fingerprints against plain set differences of paragraphs."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from sweepforge.llm import fingerprints


def elements(text):
    return {(p, k) for p, n in Counter((text or "").split("\n")).items() for k in range(n)}


def like(a, b):
    a, b = elements(a), elements(b)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("range_bytes", [8 << 20, 300])
def test_likeness_is_the_share_of_common_paragraphs(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    rng = random.Random(4)
    line = lambda: " ".join(rng.choice(["a", "é", "so", "🙂", "then"]) for _ in range(rng.randint(0, 4)))
    texts = ["\n".join(line() for _ in range(rng.choice([1, 2, 5, 12, 40]))) for _ in range(60)]
    texts += [texts[3], "", None, "\n" * 70, "x", "\n".join(str(i) for i in range(400))]
    texts.insert(10, texts[9])
    rows = [(3 * i - 50, t, i) for i, t in enumerate(texts)]
    out = fingerprints.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string, next int").repartition(3))
    out = {r.doc_id: r for r in out.collect()}
    down = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    assert len(out) == len(rows)
    for (i, text), (_, after) in zip(down, down[1:] + down[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = out[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(like(text, edited)) and r.near_next == pytest.approx(like(text, after))
        assert (r.fingerprint == r.edited_fingerprint) == (elements(text) == elements(edited))


def test_repeated_null_and_missing_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprints.fingerprint_report(spark.createDataFrame([], schema)).count() == 0
    out = fingerprints.fingerprint_report(spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.near_next) for r in out) == [(0, 0.0), (1, 0.0), (1, 1.0)]


def test_long_lines_are_compared_by_their_parts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    sentences = " ".join(" ".join(word() for _ in range(12)) + "." for _ in range(60))
    unbroken = "".join(rng.choice("กขคงจฉชซ") for _ in range(4000))
    moved = [(2 * i, t) for i, t in enumerate([sentences, "New " + sentences, unbroken, "ก" + unbroken])]
    out = {r.doc_id: r for r in fingerprints.fingerprint_report(spark.createDataFrame(moved, "doc_id long, text string")).collect()}
    # One added word or letter at the start leaves nearly all parts as they were.
    assert out[2].near_next > 0.85 and out[6].near_next > 0.85
    # Half of the first text stays, half of it is replaced: a third of all parts is shared.
    assert out[4].near_edited == pytest.approx(1 / 3, abs=0.06) and out[4].near_next == 0


def test_fingerprints_alone_give_a_few_differing_paragraphs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_differing", lambda a, b: fingerprints._unknown())
    lines = [f"line {i}" for i in range(100)]
    texts = ["\n".join(lines), "\n".join(lines[:50] + ["another"] + lines[51:])]
    out = fingerprints.fingerprint_report(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.near_next for r in out] == [pytest.approx(99 / 101)] * 2
    # A cell with one paragraph more than the other text's shows its digest, which the check confirms.
    first, second = ([[int(x, 16) for x in c.split(".")] for c in r.fingerprint.split("-")] for r in out)
    single = [(x[1] ^ y[1], x[2] ^ y[2]) for x, y in zip(first, second) if abs(x[0] - y[0]) == 1]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = spark.createDataFrame([tuple(map(signed, s)) for s in single], "d long, check long")
    assert single and found.where("check = xxhash64(d, 'check')").count() == len(single)
