"""Decontamination against a scan of every document for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sweepforge.llm import decontaminate, store


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(decontaminate.WORD, low)


def slow_report(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            for i in range(len(v) - n + 1) if v else ():
                for p in range(len(w) - n + 1):
                    if w[p:p + n] == v[i:i + n]:
                        hit |= {*range(p, p + n)}
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(2)
    vocabulary = ["the", "of", "Éa", "éa", "x1", *["w%d" % i for i in range(60)]]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(8, 40))) for i in range(12)] + [(50, "the the"), (51, ""), (52, None), (3, "the of x1")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(20)]
    for i in range(30):
        item = words(rng.choice(items[:12])[1])
        cut = item[rng.randint(0, 3):len(item) - rng.randint(0, 3)]
        docs.append((100 + i, text(5) + "!! " + ", ".join(cut).upper().replace("É", "é") + ". " + text(4)))
    return docs + [(7, None), (7, ""), docs[25], docs[25], (8, "the the the the")], items


@pytest.mark.parametrize("limit", [32 << 20, 2000])
def test_hits_match_a_full_scan(spark, monkeypatch, limit):
    monkeypatch.setattr(store.broadcast_blocks, "__defaults__", (limit,))
    docs, items = made_up_rows()
    out = decontaminate.contamination_report(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, word int"))
    assert sorted([tuple(r)[:6] for r in out.collect()], key=str) == slow_report(docs, items)


def test_empty_tables_and_filter(spark):
    docs, items = made_up_rows()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert decontaminate.contamination_report(d.limit(0), b).count() == 0
    assert {r.contaminated for r in decontaminate.contamination_report(d, b.limit(0)).collect()} == {False}
    kept = decontaminate.drop_contaminated(d, b)
    clean = [x[0] for x in slow_report(docs, items) if not x[5]]
    assert kept.columns == d.columns and sorted(r.doc_id for r in kept.collect()) == sorted(clean)
