"""The corpus pipeline on a table with one case for every stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ta", "ro"]) for _ in range(rng.randint(2, 5)))
    text = lambda n: " ".join(word() for _ in range(n))
    item, passage = text(20), text(60)
    rows = [(i, text(80), "aa", f"s{i % 3}") for i in range(60)]
    rows += [(100, rows[7][1], "aa", "s0"), (101, "Ω§¶ " * 300, None, "s0"), (102, text(30) + " " + item, "aa", "s1"),
             (103, text(90) + " " + passage, "aa", "s2"), (104, text(90) + " " + passage, "aa", "s2"), (105, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    at = docs
    for _, stage in corpus_pipeline.STAGES:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns
        kept.append({r.doc_id: r for r in at.collect()})
    language, near, repeats, clean, _ = kept
    assert set(language) == {r[0] for r in rows} - {101}
    assert set(language) - set(near) == {100}
    assert set(near) == set(repeats) and passage[:60] in repeats[103].text and passage[:60] not in repeats[104].text
    assert repeats[104].n_chars == len(repeats[104].text)
    assert set(repeats) - set(clean) == {102}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
