"""Training jobs against independent references built in the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sweepforge.operators import nn
from sweepforge.operators.scoring import Network

FEATS = ["a", "b", "c", "d"]


def _rows(n, seed):
    rng = np.random.RandomState(seed)
    x = rng.normal(0, 1, (n, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(float)
    return x, y


def _df(spark, x, y, start=0):
    rows = [(start + i, *map(float, x[i]), float(y[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, "k long, a double, b double, c double, d double, label double")


def _mean_bce(x, y, ws):
    h = np.tanh(x @ ws[0])
    p = 1 / (1 + np.exp(-np.clip(h @ ws[1], -500, 500)))
    q = np.clip(p, 1e-12, 1 - 1e-12)
    return float(np.mean(-(y[:, None] * np.log(q) + (1 - y[:, None]) * np.log(1 - q))))


def _fd_grad(x, y, ws, eps=1e-6):
    out = []
    for k, w in enumerate(ws):
        g = np.zeros_like(w)
        for idx in np.ndindex(w.shape):
            up = [v.copy() for v in ws]
            dn = [v.copy() for v in ws]
            up[k][idx] += eps
            dn[k][idx] -= eps
            g[idx] = (_mean_bce(x, y, up) - _mean_bce(x, y, dn)) / (2 * eps)
        out.append(g)
    return out


def test_network_scoring_paths_agree(spark):
    from sweepforge.operators.scoring import score_arrow, score_expressions
    x, y = _rows(30, 9)
    df = _df(spark, x, y)
    net = Network(nn.init_weights([4, 8, 8, 1]), ["relu", "tanh", "sigmoid"])
    a = {r["k"]: r["score"] for r in score_expressions(df, FEATS, net).collect()}
    b = {r["k"]: r["score"] for r in score_arrow(df, FEATS, net, ["k"]).collect()}
    ref = nn.predict(x, net.weights, net.activations)[:, 0]
    for k in range(30):
        assert a[k] == pytest.approx(ref[k], rel=1e-12)
        assert b[k] == pytest.approx(ref[k], rel=1e-12)


def test_best_models_reach_their_quality(spark, sf01):
    """Held-out quality of both fits with the default shards."""
    from sweepforge.plans import training_jobs as J
    best = {r["split"]: r for r in J.train_best_classifier(spark, sf01).collect()}
    assert best["test"]["accuracy"] >= 0.80 and best["test"]["bce"] <= 0.5
    best = {r["split"]: r for r in J.train_best_regressor(spark, sf01).collect()}
    assert best["test"]["mae"] <= 3.0


def test_steps_use_their_memory_again():
    """Later steps and shorter batches give the gradients of each run alone, without new arrays."""
    sizes, acts = [4, 6, 1, 5, 3, 1], ["relu", "linear", "tanh", "sigmoid", "sigmoid"]
    rng = np.random.RandomState(5)
    flat = rng.normal(size=(3, sum(i * o for i, o in zip(sizes, sizes[1:]))))
    weights, found, buffers = nn.layers(flat, sizes), np.empty_like(flat), nn.Buffers()
    grads, held = nn.layers(found, sizes), []
    for rows in (8, 5, 8, 5):
        x, y = _rows(rows, rows)
        sums = nn.stacked_gradients(x, y.reshape(-1, 1), weights, acts, "bce", float(rows), grads, buffers)
        for run in range(3):
            want, loss = nn.gradients(x, y.reshape(-1, 1), [w[run] for w in weights], acts, "bce", float(rows))
            np.testing.assert_allclose(found[run], np.concatenate([g.ravel() for g in want]), rtol=1e-10, atol=1e-14)
            assert sums[run] == pytest.approx(loss, rel=1e-12)
        held.append(len(buffers))
    assert held[1] == held[3]
