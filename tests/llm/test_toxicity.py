"""Toxicity scores on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np

from sweepforge.llm import toxicity


def made_up_rows(n=1500):
    rng = random.Random(6)
    words = ["w%s" % "".join(rng.choice("abcdef") for _ in range(3)) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        toxic = rng.random() < 0.2
        body = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        if toxic:
            body[rng.randrange(5)] = rng.choice(["Grobian", "lump"])
        docs.append((i, " ".join(body), "x"))
        if rng.random() < 0.5:
            labels.append((i, 1, int(toxic)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up_rows()
    d = spark.createDataFrame(docs + [(9000, None, "x"), (9001, "", "x"), (None, "lump", "x")], "doc_id long, text string, score string")
    out = toxicity.toxicity_report(d, spark.createDataFrame(labels + [(9001, 1, None)], "doc_id long, quality int, toxic int")).collect()
    assert len(out) == len(docs) + 3 and all(0 <= r.score <= 1 for r in out)
    truth = {i: any(w in t for w in ("Grobian", "lump")) for i, t, _ in docs}
    held = [r for r in out if r.held_out and r.doc_id in truth]
    assert len(held) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.98
    assert {r.doc_id: r.predicted for r in out}[9001] == 0


def test_every_telling_word_counts(spark):
    rng = random.Random(8)
    plain = [f"p{i}" for i in range(500)]
    rude = ["x" + "".join(chr(97 + int(c)) for c in f"{i:04d}") for i in range(1300)]  # made-up words, more than there are features
    docs = [(i, " ".join(rng.choices(plain, k=30) + (rng.sample(rude, 400) if i % 3 == 0 else []))) for i in range(900)]
    docs += [(1000 + i, word) for i, word in enumerate(rude)]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    features, weights = toxicity.fit(d.where("doc_id < 1000"), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int"))
    assert len(features) == len(rude) > toxicity.FEATURES == len(weights) - 1
    assert all(weights[i] > 0 for i in features.values())


def test_very_long_texts_and_repeated_rows(spark):
    docs, labels = made_up_rows(300)
    long = "word " * 400_000 + "lump"
    d = spark.createDataFrame(docs + [(5000, long, "x"), (5000, long, "x")], "doc_id long, text string, source string")
    out = [r.score for r in toxicity.toxicity_report(d, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).where("doc_id = 5000").collect()]
    assert len(out) == 2 and out[0] == out[1] and 0 <= out[0] <= 1


def test_no_examples(spark):
    d = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity_report(d, none).collect()] == [0, 0]
    assert toxicity.toxicity_report(d.limit(0), none).count() == 0


def test_risk_correction_finds_hidden_positives():
    rng = np.random.default_rng(0)
    toxic = rng.normal(2, 1, (500, 1))
    hidden = np.concatenate([rng.normal(2, 1, (300, 1)), rng.normal(-2, 1, (700, 1))])
    w = toxicity.fit_nnpu(toxic.astype("f4"), hidden.astype("f4"), 0.3)
    found = hidden @ w[:1] + w[1] > 0
    assert found[:300].mean() > 0.9 and found[300:].mean() < 0.05
