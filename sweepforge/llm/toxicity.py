"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A text without a label may be toxic too, so it is no negative example. The
non-negative positive-unlabelled risk takes the toxic share's part out of what
unlabelled texts seem to cost as negatives, and never lets the rest fall below
zero. The model is logistic over counts of the words that set the toxic examples
apart; when these are many, the less telling ones share features. The examples are chosen by id and label; only
their texts are fetched, and counted where they lie.

Defined cases: null and empty texts get the score of a text without such words;
without a toxic example every score is 0. Labels with a null flag are ignored. Repeated rows
each get their score, and count as often in the fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepforge.llm.sampling import sample_by_label
from sweepforge.llm.store import saved
from sweepforge.session import ship_package

#: Toxic and unlabelled texts, each, that the model is fitted on at most (about).
SAMPLE = 6000
FEATURES, STEPS, RATE, DECAY = 1024, 400, 0.05, 1e-4
WORD = regex.compile(r"\p{L}+")


def telling_words(sample: DataFrame) -> list[str]:
    """All words in clearly more toxic texts than others, the most telling first."""
    n, m = (sample.agg(F.count(F.when(F.col("confirmed") == side, 1))).first()[0] or 1 for side in (True, False))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = (sample.select("confirmed", F.explode(words).alias("word")).groupBy("word")
              .agg(F.count(F.when(F.col("confirmed"), 1)).alias("a"), F.count("*").alias("all")).where("a >= 3"))
    share = F.col("all") / (n + m)
    z = (F.col("a") / n - (F.col("all") - F.col("a")) / m) / F.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
    return [r.word for r in counts.withColumn("z", z).where("z > 5").orderBy(F.desc("z"), "word").collect()]


def _found(text: str | None, features: dict[str, int]) -> Counter:
    """Counts of a text's telling words by feature."""
    return Counter(features[w] for w in WORD.findall((text or "").lower()) if w in features)


def choose_examples(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, float]:
    """``confirmed, text`` of a bounded sample of confirmed and other texts, and the toxic share of labelled ones."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = docs.select("doc_id").distinct().join(marks, "doc_id", "left").withColumn("confirmed", F.coalesce(F.col("toxic") == 1, F.lit(False)))
    # Ids and labels are small beside the texts; at most about two samples of ids are broadcast.
    marked = saved(marked, "toxic-labels")
    share = marked.agg(F.avg("toxic")).first()[0] or 0.0
    ids = sample_by_label(marked, "confirmed", F.col("doc_id"), sample).select("doc_id", "confirmed")
    return saved(docs.join(F.broadcast(ids), "doc_id").select("confirmed", "text"), "toxic-sample"), share


def fit_nnpu(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative positive-unlabelled logistic risk."""
    p, u = (np.c_[x, np.ones(len(x), np.float32)] for x in (toxic, other))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-x @ w)) for x in (p, u))
        as_negative = -np.log(np.maximum(1 - su, 1e-9)).mean() + prior * np.log(np.maximum(1 - sp, 1e-9)).mean()
        corrected = su @ u / len(u) - prior * (sp @ p) / len(p)
        # Once the corrected part is negative it is overfitted: step back on it alone.
        g = prior * ((sp - 1) @ p) / len(p) + corrected if as_negative >= 0 else -corrected
        g[:-1] += DECAY * w[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= RATE * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, int], np.ndarray]:
    """The feature of each telling word, and weights, learned from ``doc_id, text`` and the confirmed examples among ``labels``."""
    ship_package(docs.sparkSession)
    chosen, share = choose_examples(docs, labels, sample)
    half = FEATURES // 2
    features = {w: i if i < FEATURES else half + i % half for i, w in enumerate(telling_words(chosen))}
    width = min(len(features), FEATURES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_found(t.as_py(), features) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("confirmed"), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                                              pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], ["confirmed", "features", "counts"])

    x: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for r in chosen.mapInArrow(count, "confirmed boolean, features array<int>, counts array<int>").collect():
        row = np.zeros(width, np.float32)
        row[r.features] = np.log1p(r.counts)
        x[r.confirmed].append(row)
    if not x[True] or not x[False]:
        return {}, np.array([-50.0])
    return features, fit_nnpu(np.array(x[True]), np.array(x[False]), min(max(share, 0.001), 0.9))


def score(docs: DataFrame, model: tuple[dict[str, int], np.ndarray]) -> DataFrame:
    """``doc_id, score`` for every row."""
    ship_package(docs.sparkSession)
    features, weights = model

    def one(text: str | None) -> float:
        return float(1 / (1 + np.exp(-(weights[-1] + sum(weights[i] * np.log1p(n) for i, n in _found(text, features).items())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([one(t.as_py()) for t in b.column("text")], pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the held-out fifth of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(docs.select("doc_id", "text").where(~held_out), labels.select("doc_id", "toxic").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
