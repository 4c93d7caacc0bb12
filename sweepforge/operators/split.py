"""Exact, seeded 60/20/20 splits (plain and stratified) without one big partition.

Sizes follow the hold-out rule: ``held = ceil(0.4 n)``, ``train = n - held``,
``test = ceil(held / 2)``, ``val = held - test``.  A stratified split shares
``train`` among classes by largest remainder (ties to the smaller class
value), then ``val`` from each class's held rows the same way; the rest of a
class is ``test``.

Membership: rows are ranked within their stratum by a seeded hash of the
row key, so the result depends only on the seed and the keys -- never on
partitioning or input order.  The rank is exact but computed without a
window over a whole class: rows fall into 65,536 hash-ordered buckets, a
tiny table of per-bucket counts gives each bucket's starting offset, and
``row_number`` runs within buckets only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import order_hash

BUCKET_SHIFT = 48  # 64 - 16 bits: 65,536 ordered buckets
SPLITS = ("train", "val", "test")


def holdout_sizes(n: int) -> tuple[int, int, int]:
    """(train, val, test) sizes for ``n`` samples with exact integer arithmetic."""
    held = (2 * n + 4) // 5
    test = (held + 1) // 2
    return n - held, held - test, test


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` among strata proportionally to ``counts``.

    Each stratum gets ``floor(total * n_c / n)``; the units left over go to
    the largest fractional parts, ties to the smaller stratum value.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_quotas(counts: dict) -> dict:
    """Per stratum ``(train, val, test)`` sizes; a stratum under two rows is an error."""
    small = {c: k for c, k in counts.items() if k < 2}
    if small:
        raise ValueError(f"every class needs at least two samples; got {small}")
    n = sum(counts.values())
    train, val, _ = holdout_sizes(n)
    tr = largest_remainder(counts, train)
    held = {c: counts[c] - tr[c] for c in counts}
    va = largest_remainder(held, val)
    return {c: (tr[c], va[c], held[c] - va[c]) for c in counts}


def exact_rank(df: DataFrame, key: str, stratum: str | None, seed: int, salt: str
               ) -> DataFrame:
    """Add ``_rank`` (1..n_c) by seeded hash order of ``key`` within each stratum."""
    s = F.col(stratum) if stratum else F.lit(0)
    o = order_hash(seed, salt, key)
    d = df.withColumn("_s", s).withColumn("_o", o).withColumn(
        "_b", F.shiftright(F.col("_o"), BUCKET_SHIFT))
    counts = d.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_s", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))
    # At most (strata x 65,536) rows: a bounded broadcast.
    w = Window.partitionBy("_s", "_b").orderBy("_o", key)
    return (d.join(F.broadcast(offsets), ["_s", "_b"], "inner")
            .withColumn("_rank", F.col("_off") + F.row_number().over(w))
            .drop("_off", "_b", "_o"))


def _assign(ranked: DataFrame, quotas: dict) -> DataFrame:
    split = None
    for c, (tr, va, _) in quotas.items():
        here = F.col("_s") == F.lit(c)
        case = (F.when(F.col("_rank") <= tr, "train")
                .when(F.col("_rank") <= tr + va, "val").otherwise("test"))
        split = F.when(here, case) if split is None else split.when(here, case)
    return ranked.withColumn("split", split).drop("_s", "_rank")


def stratum_counts(df: DataFrame, stratum: str) -> dict:
    """Rows per stratum value (a handful of values, collected as a dict)."""
    rows = df.groupBy(stratum).count().collect()
    return {r[stratum]: r["count"] for r in rows}


def stratified_split(df: DataFrame, key: str, stratum: str, seed: int = 42,
                     counts: dict | None = None) -> DataFrame:
    """Add ``split`` with exact per-class 60/20/20 sizes."""
    counts = counts if counts is not None else stratum_counts(df, stratum)
    if None in counts:
        raise ValueError("stratum column has NULL values")
    quotas = stratified_quotas(counts)
    return _assign(exact_rank(df, key, stratum, seed, "split"), quotas)


def plain_split(df: DataFrame, key: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Add ``split`` with exact overall 60/20/20 sizes."""
    n = n if n is not None else df.count()
    tr, va, te = holdout_sizes(n)
    return _assign(exact_rank(df, key, None, seed, "split"), {0: (tr, va, te)})


def split_sizes(df: DataFrame, stratum: str | None = None) -> DataFrame:
    """Rows per split (and per stratum when given)."""
    g = ["split"] + ([stratum] if stratum else [])
    return df.groupBy(*g).agg(F.count(F.lit(1)).alias("rows"))
