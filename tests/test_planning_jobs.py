"""Planning jobs on hand-written rows and against plain-Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from sweepforge.operators import metrics as M
from sweepforge.operators import runs as R
from sweepforge.sources.tables import RUN_RECORDS

AT = dt.datetime(2026, 3, 1)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _run(run_id, optimizer="sgd", architecture="A1", rate=0.1, **more):
    return {"run_id": run_id, "config_id": 1, "problem_name": "p", "architecture": architecture,
            "optimizer": optimizer, "learning_rate": rate, "batch": 16, "finished_at": AT, **more}


def test_matched_curves(spark):
    runs = _table(spark, RUN_RECORDS, [
        _run(5, train_loss_history=[0.5, 0.4], val_loss_history=[0.6]),
        _run(3, architecture="A2", train_loss_history=None, val_loss_history=[math.nan]),
        _run(7, " Momentum_SGD "), _run(8, "adabelief"), _run(9, "adabelief")])
    got = {(r.factor, r.run_id, r.epoch): r for r in R.matched_curves(runs).collect()}
    # Two adabelief runs leave the optimizer group incomplete.
    assert set(got) == {("architecture", 5, 1), ("architecture", 5, 2), ("architecture", 3, 1)}
    assert got["architecture", 5, 2][1:] == (5, 5, 1, 2, 0.4, None, 2)
    late = got["architecture", 3, 1]
    assert (late.first_run_id, late.position, late.train_loss, late.end_epoch) == (5, 2, None, 0)
    assert math.isnan(late.val_loss)
    setting = {"config_id": 1, "learning_rate": 0.1, "batch": 16}
    assert R.matched_curves(runs, "architecture", setting | {"optimizer": "sgd"}).count() == 3
    with pytest.raises(ValueError):
        R.matched_curves(runs, "optimizer", setting | {"architecture": "A1"})


def test_missing_runs(spark):
    grid = spark.createDataFrame(
        [(1, i, "p", "A1", o, 0.1, 16) for i, o in enumerate(["sgd", "momentum", "adabelief", "sgd"])],
        "config_id long, grid_pos int, problem_name string, architecture string, optimizer string, "
        "learning_rate double, batch int")
    runs = _table(spark, RUN_RECORDS, [
        _run(1, "SGD", test_metric=math.nan), _run(2, test_metric=None), _run(3, "momentumsgd", test_metric=0.5)])
    got = {r.grid_pos: r.failed_runs for r in R.missing_runs(grid, runs).collect()}
    assert got == {0: 2, 2: 0, 3: 2}
    assert R.missing_runs(grid.limit(0), runs).count() == 0


def _accuracy(rows, t):
    return sum(float(p >= t) == y for y, p in rows) / len(rows) if rows else None


def test_best_thresholds_match_trying_every_candidate(spark):
    rng = random.Random(5)
    pick = [0.0, 1.0, 0.5, 0.2, 1e-12, 1 - 1e-12, -3.0, 7.0, math.nan, math.inf]
    rows = [(run, i, rng.choice(["val", "test", "train"]) if run else "val", float(rng.random() < 0.5),
             rng.choice(pick) if rng.random() < 0.4 else rng.random()) for run in range(12) for i in range(rng.randint(1, 60))]
    rows += [(50, i, "val", y, p) for i, (y, p) in enumerate([(0.0, 0.2), (1.0, 0.3), (1.0, 0.9)])]
    rows += [(51, 0, "val", 0.0, math.nan), (52, 0, "test", 1.0, 0.7), (53, 0, "val", None, 0.1), (54, 0, "val", 1.0, None)]
    df = spark.createDataFrame(rows, "run_id long, sample_id long, split string, y_true double, y_pred double")
    got = {r.run_id: r for r in M.best_thresholds(df).collect()}
    by = defaultdict(lambda: {"val": [], "test": [], "train": []})
    for run, _i, split, y, p in rows:
        if y is not None and p is not None:
            by[run][split].append((y, p))
    assert set(got) == {run for run, s in by.items() if s["val"]} and got[50].threshold == 0.3
    for run, r in got.items():
        val, test = by[run]["val"], by[run]["test"]
        t = min({0.5} | {p for _y, p in val if not math.isnan(p)}, key=lambda t: (-_accuracy(val, t), t != 0.5, t))
        want = (run, t, _accuracy(val, t), len(test), _accuracy(test, t), _accuracy(test, 0.5))
        assert tuple(r) == pytest.approx(want)
