"""Checkpoint models as columns: hand-built weights against NumPy, and the
drift job on a copy of the smallest tables with test predictions added."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sweepforge.operators import nn
from sweepforge.operators.scoring import forward, model_rows, network_from_rows, stack_fits
from sweepforge.plans.scoring_jobs import checkpoint_drift
from sweepforge.sources.tables import (BANKNOTE_FEATURES, BUILDING_FEATURES, SCHEMAS,
                                       read_table)

from .conftest import data_dir


def _weights(spark, cells):
    return spark.createDataFrame(cells, SCHEMAS["model_weights"])


def test_model_rows_and_forward_match_numpy(spark):
    rng = np.random.default_rng(7)
    w0, w1 = rng.normal(size=(3, 4)), rng.normal(size=(4, 1))
    cells = [(1, 0, i, j, float(w0[i, j])) for i in range(3) for j in range(4)]
    cells += [(1, 1, i, 0, float(w1[i, 0])) for i in range(4)]
    cells.append((1, 1, 2, 0, float(w1[2, 0])))          # repeated cell counts once
    # Run 2: a missing cell (layer 0, i=1, j=0) is 0; one linear layer.
    w2 = np.array([[0.5], [0.0], [-1.5]])
    cells += [(2, 0, 0, 0, 0.5), (2, 0, 2, 0, -1.5)]
    cells.append((3, 0, -1, 0, 9.0))                    # negative index: ignored
    cells += [(4, 0, 0, 0, 1.0), (4, 2, 0, 0, 1.0)]     # a layer missing: no stack
    models = model_rows(_weights(spark, cells))
    acts = {1: ["tanh", " Sigmoid"], 2: ["linear"], 4: ["linear", "linear"]}
    xs = rng.normal(size=(5, 3))
    xs[0, 1] = np.nan
    rows = [(r, k, [float(v) for v in xs[k]], acts[r]) for r in (1, 2, 4) for k in range(5)]
    data = spark.createDataFrame(rows, "run_id long, k int, x array<double>, acts array<string>")
    got = (data.join(models, "run_id")
           .select("run_id", "k", stack_fits(F.col("layers"), F.col("acts"), F.lit(3)).alias("ok"),
                   forward(F.col("x"), F.col("layers"), F.col("acts")).alias("p"))
           .collect())
    assert {r["run_id"] for r in models.collect()} == {1, 2, 4}
    assert [r["layers"] for r in models.collect() if r["run_id"] == 4] == [None]
    want = {1: nn.predict(xs, [w0, w1], ["tanh", "sigmoid"])[:, 0],
            2: nn.predict(xs, [w2], ["linear"])[:, 0]}
    for r in got:
        if r["run_id"] == 4:
            assert r["ok"] is False
            continue
        assert r["ok"] is True
        e = want[r["run_id"]][r["k"]]
        assert (np.isnan(e) and np.isnan(r["p"])) or r["p"] == pytest.approx(e, abs=1e-12)


def test_stack_fits_shapes(spark):
    cells = [(1, 0, i, j, 1.0) for i in range(4) for j in range(2)] + \
            [(1, 1, i, 0, 1.0) for i in range(3)]        # 2 outputs feed 3 inputs
    m = model_rows(_weights(spark, cells)).select(
        stack_fits(F.col("layers"), F.array(F.lit("relu"), F.lit("relu")), F.lit(4)).alias("ok"),
        stack_fits(F.col("layers"), F.array(F.lit("relu")), F.lit(4)).alias("short"))
    assert m.collect()[0].asDict() == {"ok": False, "short": False}


def _copy_with_predictions(spark, root):
    """Copy the tables, with made-up test predictions for the checkpointed runs."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS.keys() - {"checkpoint_predictions"}:
        read_table(spark, root, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    runs = read_table(spark, root, "run_records").select("run_id", "config_id").distinct()
    ids = read_table(spark, root, "model_weights").select("run_id").distinct()
    cfg = read_table(spark, root, "experiment_configs").select(
        "config_id", F.lower(F.trim("task_type")).alias("task"))
    task_runs = ids.join(runs, "run_id").join(cfg, "config_id").select("run_id", "task")
    scans = read_table(spark, root, "banknote_scans").select(
        F.lit("classification").alias("task"), F.col("scan_id").alias("sample_id"),
        F.col("class").cast("double").alias("y_true"))
    builds = read_table(spark, root, "building_surveys").select(
        F.lit("regression").alias("task"), F.col("building_id").alias("sample_id"),
        F.col("Heating_Load").alias("y_true"))
    samples = scans.unionByName(builds)
    preds = (task_runs.join(samples, "task")
             .select("run_id", F.lit("test").alias("split"), "sample_id", "y_true",
                     F.lit(0.75).alias("y_pred"), F.current_timestamp().alias("scored_at")))
    preds.write.mode("append").parquet(os.path.join(out, "checkpoint_predictions.parquet"))
    return out


def test_checkpoint_drift_matches_brute_force(spark):
    from sweepforge.operators.scoring import score
    from sweepforge.plans.scoring_jobs import score_with_checkpoint
    root = _copy_with_predictions(spark, data_dir("sf0.001"))
    got = {r["run_id"]: r for r in checkpoint_drift(spark, root).collect()}
    assert any(r["fits"] and r["test_rows"] for r in got.values())
    preds = read_table(spark, root, "checkpoint_predictions").where(F.col("split") == "test")
    for run_id, r in got.items():
        if not r["fits"]:
            assert r["checkpoint_metric"] is None
            continue
        rec = (read_table(spark, root, "run_records").where(F.col("run_id") == run_id)
               .orderBy(F.desc("finished_at")).first())
        cls = r["task"] == "classification"
        if rec["preprocessing_enabled"] and rec["scale_features"]:
            scored = score_with_checkpoint(spark, root, run_id)
        else:
            table = read_table(spark, root, "banknote_scans" if cls else "building_surveys")
            key = "scan_id" if cls else "building_id"
            feats = BANKNOTE_FEATURES if cls else BUILDING_FEATURES
            w = read_table(spark, root, "model_weights").where(F.col("run_id") == run_id).collect()
            cfg = read_table(spark, root, "experiment_configs").where(
                F.col("config_id") == rec["config_id"]).first()
            arch = next(a for a in cfg["architectures"] if a["name"] == rec["architecture"])
            net = network_from_rows(w, [l["activation"].strip() for l in arch["layers"]])
            ok = table.dropDuplicates([key]).na.drop(subset=feats).where(
                " AND ".join(f"NOT isnan({c})" for c in feats))
            scored = score(ok.select(F.col(key).alias("sample_id"), *feats), feats, net,
                           ["sample_id"])
        s = {x["sample_id"]: x["score"] for x in scored.collect()}
        rows = [(x["y_true"], s[x["sample_id"]]) for x in preds.where(
            F.col("run_id") == run_id).dropDuplicates(["sample_id"]).collect()
            if x["y_true"] is not None and x["sample_id"] in s]
        assert r["test_rows"] == len(rows)
        y = np.array([a for a, _ in rows])
        p = np.array([b for _, b in rows])
        if cls:
            met = np.mean((np.where(np.isnan(p), 0.0, (p >= 0.5).astype(float))) == y)
            stored = np.mean((0.75 >= 0.5) == y)
        else:
            met = np.mean(np.abs(y - p))
            stored = np.mean(np.abs(y - 0.75))
        assert r["checkpoint_metric"] == pytest.approx(met, rel=1e-9)
        assert r["stored_metric"] == pytest.approx(stored, rel=1e-9)
        if rec["test_metric"] is not None and r["recorded_metric"] is not None:
            assert r["metric_drift"] == pytest.approx(met - r["recorded_metric"], rel=1e-9)
