"""Language identification on made-up text in invented languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sweepforge.llm import language

SOUNDS = {"aa": ["ka", "lo", "mi", "ta", "ro"], "bb": ["sch", "ung", "ein", "ber", "tz"], "cc": ["eau", "qui", "ç", "oir", "é"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def labelled(spark, n=60):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, rng.randint(5, 80)), lang, "s1") for i, lang in enumerate(list(SOUNDS) * n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_held_out_pages(spark):
    rng = random.Random(8)
    rows = []
    for i in range(90):
        lang = list(SOUNDS)[i % 3]
        body = text(rng, lang, 20) if i % 10 else ""  # some pages leave it to the other evidence
        rows.append((i, f"https://{lang}.site.x{lang}/p", f'<html lang="{lang}"><script>{text(rng, "aa", 50)}</script><p>{body}</p>', "clash"))
    rows += [(90, None, None, None), (91, "no address", "", None), (92, "http://h.xaa/", "<p>" + "Ω§¶ " * 200, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    out = {r.page_id: r for r in language.identify_pages(pages, labelled(spark)).collect()}
    assert len(out) == 93
    assert all(out[i].language == list(SOUNDS)[i % 3] for i in range(90))
    assert out[92].language == language.UNKNOWN
    assert all(0 < r.confidence <= 1 for r in out.values())


def test_only_texts_in_no_language_go(spark):
    docs = labelled(spark).withColumn("host", F.lit(1))
    odd = spark.createDataFrame([(900, "Ω§¶ " * 200, None, None, 1), (901, None, None, None, 1), (902, "", "bb", "s1", 1), (None, "ka lo", None, "s1", 1)], docs.schema)
    kept = language.keep_known_languages(docs.unionByName(odd))
    assert kept.columns == docs.columns
    gone = {*range(180), 901, 902, None, 900} - {r.doc_id for r in kept.collect()}
    assert gone == {900}
    assert language.keep_known_languages(docs.limit(0)).count() == 0
