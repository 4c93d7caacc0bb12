"""Exact quantiles by selection against sorted values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sweepforge.operators import quantiles


@pytest.mark.parametrize("few", [quantiles.FEW, 3])
def test_quantiles_match_sorted_values(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "ACCURACY", 50 if few == 3 else 10_000)
    rng = np.random.default_rng(11)
    n = 3000
    columns = {"normal": rng.normal(size=n), "tails": rng.normal(size=n) * 10.0 ** rng.integers(-200, 200, n), "two values": rng.integers(0, 2, n) * 1e300,
               "mostly one": np.where(rng.random(n) < 0.01, rng.normal(size=n), 7.0), "few": np.where(np.arange(n) < 4, np.arange(n), np.nan), "none": np.full(n, np.nan),
               "infinite": np.where(np.arange(n) % 3 == 0, np.inf, -np.arange(n)), "ends": np.repeat([-np.inf, 1.0, np.inf], n // 3)}
    data = spark.createDataFrame([tuple(None if math.isnan(v) else float(v) for v in r) for r in zip(*columns.values())], ", ".join(f"`{c}` double" for c in columns)).persist()
    counts = {c: int((~np.isnan(v)).sum()) for c, v in columns.items()}
    wanted = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = quantiles.exact_quantiles(data, {c: F.col(f"`{c}`") for c in columns}, counts, wanted)
    for c, v in columns.items():
        v = np.sort(v[~np.isnan(v)])
        for p, q in zip(wanted, got[c]):
            at = p * (len(v) - 1)
            if not len(v):
                assert q is None
            elif v[math.floor(at)] == v[math.ceil(at)]:
                assert q == v[math.floor(at)]
            else:
                assert q == pytest.approx((math.ceil(at) - at) * v[math.floor(at)] + (at - math.floor(at)) * v[math.ceil(at)], rel=1e-12)


def test_sketches_stay_small(spark, monkeypatch):
    """One task merges the sketches of all partitions, so they are coarse; the result is exact all the same."""
    asked, sketch = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda c, p, accuracy: asked.append(accuracy) or sketch(c, p, accuracy))
    data = spark.range(200_001).select((F.col("id") * 7919 % 200_001).cast("double").alias("v"))
    assert quantiles.exact_quantiles(data, {"v": F.col("v")}, {"v": 200_001}, [0.25, 0.5, 0.75]) == {"v": [50_000.0, 100_000.0, 150_000.0]}
    assert asked and max(asked) <= 1_000
