"""SimHash against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sweepforge.llm import simhash


def slow_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[ \t-\r]+", low) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(ids, bits, distance):
    label = {i: i for i in range(len(ids))}
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if bin(bits[i] ^ bits[j]).count("1") <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return [min(ids[j] for j in range(len(ids)) if label[j] == label[i] and ids[j] is not None) for i in range(len(ids))]


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeÉÄ") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(400)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for _ in range(4):
            c = list(b)
            for _ in range(rng.randint(1, 3)):
                c[rng.randrange(len(c))] = word().upper()
            texts.append("\t".join(c))
    return texts + [None, "", " \n", "one", "One", "one two", texts[0], texts[0], "x " * 5000]


def test_components_match_all_pairs(spark):
    texts = made_up_texts()
    ids = list(range(100, 100 + len(texts)))
    random.Random(1).shuffle(ids)
    rows = [(i, t, "extra") for i, t in zip(ids, texts)]
    out = simhash.near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    bits = [slow_fingerprint(t) for t in texts]
    assert {r.doc_id: int(r.fingerprint, 16) for r in out} == dict(zip(ids, bits))
    assert {r.doc_id: r.component_id for r in out} == dict(zip(ids, slow_components(ids, bits, 3)))


@pytest.mark.parametrize("branch", [100_000, 4])
def test_links_connect_every_near_pair(spark, monkeypatch, branch):
    monkeypatch.setattr(simhash, "BRANCH", branch)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**62, 40)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(62, rng.integers(1, 4), replace=False)) for b in base for _ in range(6)]
    same_start = [int(x) for x in rng.integers(0, 2**18, 60)]
    values = sorted({*map(int, base), *near, *same_start, 0, -1, -2})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "bits long")).collect()
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links:
        root[top(r.a)] = top(r.b)
    bits = {v: v % 2**64 for v in values}
    want = slow_components(list(range(len(values))), [bits[v] for v in values], 3)
    have = {}
    for i, v in enumerate(values):
        have.setdefault(top(v), []).append(i)
    assert sorted(map(tuple, have.values())) == sorted(
        tuple(i for i, w in enumerate(want) if w == c) for c in set(want))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (1, "a b c d", 2), (1, "a b c d", 2), (2, "other words here", 3), (2, "and more text", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component for r in kept.collect()) == [2, 3, 4, 5]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_report(docs).count() == 0
    assert simhash.drop_near_duplicates(docs.withColumn("n", F.lit(1))).count() == 0
