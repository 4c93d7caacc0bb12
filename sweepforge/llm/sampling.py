"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``key``.

    Labels with fewer rows are taken whole. Nothing is sorted: the share to take
    follows from the label's row count.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | (F.col(label).eqNullSafe(F.lit(value)) & (place < int(1_000_000 * min(1.0, per_label / n))))
    return rows.where(chosen)
