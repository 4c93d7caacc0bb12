"""Mixing against targets computed by repeated resharing."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sweepforge.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1), cap=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, open_ = sum(sizes.values()), {}, set(names)
    while open_:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > cap * sizes[s]}
        if not over:
            return target | share
        target |= {s: cap * sizes[s] for s in over}
        open_ -= over
    return target


def test_mix_comes_near_every_target(spark):
    rows = []
    for source, n, words in [("big", 3000, 20), ("mid", 800, 7), ("a", 100, 3), (None, 400, 10), ("void", 5, 0), ("é", 300, 12)]:
        rows += [(len(rows) + i, " ".join(["w"] * (words + i % 3)) if words else " \t", source) for i in range(n)]
    rows.append((99999, None, "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    out = mixing.mix_report(docs).collect()
    assert len(out) == len(rows)
    text = {r[0]: r[1] for r in rows}
    sizes, taken = {}, {}
    for r in out:
        assert r.size == len(re.findall(r"[^ \t-\r]+", text[r.doc_id] or ""))
        assert r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = slow_targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 30
    again = {r.doc_id: r.taken for r in mixing.mix_report(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in out}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in out)


def test_empty_table_and_single_source(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_report(none).count() == 0
    one = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (2, "c", None)], none.schema)
    assert sorted((r.doc_id, r.taken) for r in mixing.mix_report(one).collect()) == [(1, 2), (1, 2), (2, 1)]
