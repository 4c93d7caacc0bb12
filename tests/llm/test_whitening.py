"""Whitening against one dense eigendecomposition, and rank-one updates against the same."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sweepforge.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, grid string"


@pytest.mark.parametrize("kind", ["spread", "few directions", "equal values", "one at a time", "zero"])
def test_updates_match_dense_decomposition(kind):
    rng = np.random.default_rng(3)
    rows = {"spread": rng.normal(size=(80, 12)) * 10 ** rng.uniform(-4, 4, 12), "few directions": rng.normal(size=(60, 3)) @ rng.normal(size=(3, 12)),
            "equal values": rng.integers(-1, 2, size=(90, 12)).astype(float), "one at a time": np.vstack([np.eye(12) * 3, np.eye(12)]), "zero": np.zeros((3, 12))}[kind]
    values, vectors = np.zeros(12), np.eye(12)
    for row in rows:
        values, vectors = whitening.add_outer(values, vectors, row)
    scatter = rows.T @ rows
    size = max(np.abs(scatter).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-13 * size)
    assert np.allclose(scatter @ vectors, vectors * values, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def dense(rows, size, components):
    """Expected n, deviation, values and whitened coordinates (signs aside) by vec_id."""
    good = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v in rows if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in good}), float)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    return [(i, k + 1, n, sum((n * x - s) ** 2 for x, s in zip(v, sums)), abs((np.array(v) - fit.mean(0)) @ vectors[:, k]) / math.sqrt(values[k]), values[k] / values.sum())
            for i, v in good for k in range(min(components, size))]


def test_whitened_components_match_dense_result(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 20)) * np.linspace(3, 0.3, 20) + 5
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)] + [(7, rows[7][1])]
    rows += [(2000, None), (2001, [None] * 20), (2002, [float("nan")] * 20), (2003, [float("inf")] + [0.0] * 19), (2004, [1.0, 2.0]), (2005, [])]
    out = whitening.whitening_report(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(7)).collect()
    want = dense(rows, 20, 16)
    assert len(out) == len(want) == 701 * 16
    for got, (i, k, n, deviation, whitened, explained) in zip(sorted(out, key=lambda r: (r.vec_id, r.component)), sorted(want)):
        assert (got.vec_id, got.component, got.n, got.deviation) == (i, k, n, deviation)
        assert abs(abs(got.whitened) - whitened) < 1e-7 and abs(got.explained - explained) < 1e-12 and got.identity_error < 1e-9


def test_flat_and_missing_vectors(spark):
    flat = whitening.whitening_report(spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (None, [2.0, 0.0], None)], SCHEMA)).collect()
    assert sorted((r.component, r.whitened if r.whitened is None else abs(round(r.whitened, 9))) for r in flat if r.vec_id) == [(1, 1.0), (1, 1.0), (2, None), (2, None)]
    assert len(flat) == 6 and {r.deviation for r in flat} == {64 ** 2}
    one = whitening.whitening_report(spark.createDataFrame([(1, [1e300, -0.5], "a")], SCHEMA)).collect()
    assert [(r.whitened, r.deviation, r.explained, r.identity_error) for r in one] == [(None, 0, 0.0, 0.0)] * 2
    far = whitening.whitening_report(spark.createDataFrame([(1, [1e300], "a"), (2, [-1e300], "a")], SCHEMA)).collect()
    assert [r.deviation for r in far] == [None, None]
    for rows in ([], [(1, None, "a")]):
        assert whitening.whitening_report(spark.createDataFrame(rows, SCHEMA)).count() == 0
