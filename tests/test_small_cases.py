"""Hand-worked cases for the rules of each operator, on rows the tests build."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sweepforge.functions.curves import convergence_epoch, stop_replay
from sweepforge.operators import metrics as M
from sweepforge.operators import nn
from sweepforge.operators import runs as R
from sweepforge.operators import samples as S
from sweepforge.operators import split as SP
from sweepforge.operators.scaling import fit_scaler
from sweepforge.operators.scoring import activation_column

NAN = float("nan")


def test_dedupe_and_audit(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 1, "a"), (3, 1, "b"), (4, None, "a"),
                                (5, None, "a")], "id int, x int, y string")
    audit = S.duplicate_audit(df, ["x", "y"], "t").collect()[0]
    assert (audit["rows_before"], audit["rows_after"], audit["removed"]) == (5, 3, 2)
    kept = sorted(r["id"] for r in S.dedupe_samples(df, "id", ["x", "y"]).collect())
    assert kept == [1, 3, 4]


def test_dedupe_nan_and_negative_zero_are_equal(spark):
    df = spark.createDataFrame([(1, NAN), (2, NAN), (3, 0.0), (4, -0.0), (5, None), (6, None)],
                               "id int, x double")
    kept = sorted(r["id"] for r in S.dedupe_samples(df, "id", ["x"]).collect())
    assert kept == [1, 3, 5]


@pytest.mark.parametrize("n,sizes", [(10, (6, 2, 2)), (11, (6, 2, 3)), (768, (460, 154, 154)),
                                     (15, (9, 3, 3)), (1, (0, 0, 1))])
def test_holdout_sizes(n, sizes):
    assert SP.holdout_sizes(n) == sizes
    assert sum(sizes) == n


def test_stratified_quotas():
    q = SP.stratified_quotas({0: 10, 1: 5})
    assert q[0] == (6, 2, 2) and q[1] == (3, 1, 1)
    with pytest.raises(ValueError):
        SP.stratified_quotas({0: 10, 1: 1})


def test_largest_remainder_ties_go_to_smaller_class():
    # 3 units over two equal classes: the remainder tie goes to class 0.
    assert SP.largest_remainder({0: 5, 1: 5}, 3) == {0: 2, 1: 1}


def test_stratified_split_exact_and_partition_independent(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, c int")
    a = SP.stratified_split(df, "k", "c").collect()
    b = SP.stratified_split(df.repartition(7).orderBy(F.desc("k")), "k", "c").collect()
    assert sorted((r["k"], r["split"]) for r in a) == sorted((r["k"], r["split"]) for r in b)
    counts = {}
    for r in a:
        counts[(r["c"], r["split"])] = counts.get((r["c"], r["split"]), 0) + 1
    q = SP.stratified_quotas({0: 666, 1: 334})
    for c in (0, 1):
        assert (counts[(c, "train")], counts[(c, "val")], counts[(c, "test")]) == q[c]


def test_plain_split_sizes(spark):
    df = spark.range(768).withColumnRenamed("id", "k")
    s = SP.plain_split(df, "k").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in s} == {"train": 460, "val": 154, "test": 154}


def test_scaler_population_std_and_constant(spark):
    st = fit_scaler(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double"), ["x"])
    assert st.mean["x"] == pytest.approx(2.0)
    assert st.std["x"] == pytest.approx(0.816497, rel=1e-6)
    scaled = [r["x"] for r in st.apply(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double"))
              .orderBy("x").collect()]
    assert scaled == pytest.approx([-1.224745, 0.0, 1.224745], rel=1e-6)
    st = fit_scaler(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert st.std["x"] == 1e-8
    assert st.apply(spark.createDataFrame([(6.0,)], "x double")).collect()[0]["x"] == \
        pytest.approx(1e8)
    with pytest.raises(ValueError):
        fit_scaler(spark.createDataFrame([], "x double"), ["x"])


def test_sigmoid_clip_and_nan(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,), (NAN,), (None,)], "x double")
    got = [r["s"] for r in df.select(activation_column("sigmoid", F.col("x")).alias("s"))
           .collect()]
    assert got[0] == pytest.approx(7.124576e-218, rel=1e-6)
    assert got[1] == 0.5 and got[2] == 1.0
    assert math.isnan(got[3]) and got[4] is None
    relu = [r["s"] for r in df.select(activation_column("relu", F.col("x")).alias("s")).collect()]
    assert relu[:3] == [0.0, 0.0, 1000.0] and math.isnan(relu[3]) and relu[4] is None


def test_metrics_small(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "y double, p double")
    r = df.agg(F.avg(M.squared_error("y", "p")).alias("mse"),
               F.avg(M.absolute_error("y", "p")).alias("mae")).collect()[0]
    assert (r["mse"], r["mae"]) == (2.5, 1.5)
    df = spark.createDataFrame([(1.0, 0.9), (0.0, 0.2), (1.0, 0.5)], "y double, p double")
    r = df.agg(F.avg(M.bce_term("y", "p")).alias("bce"),
               F.avg(M.correct("y", "p")).alias("acc")).collect()[0]
    assert r["bce"] == pytest.approx(0.340550, rel=1e-5) and r["acc"] == 1.0
    one = spark.createDataFrame([(1.0, 0.0)], "y double, p double")
    assert one.select(M.bce_term("y", "p").alias("b")).collect()[0]["b"] == \
        pytest.approx(27.631021, rel=1e-6)
    nan = spark.createDataFrame([(1.0, NAN)], "y double, p double")
    r = nan.select(M.bce_term("y", "p").alias("b"), M.correct("y", "p").alias("c")).collect()[0]
    assert math.isnan(r["b"]) and r["c"] == 0.0


def test_gradient_one_linear_layer():
    x = np.array([[1.0], [2.0]])
    y = np.array([[1.0], [2.0]])
    w = [np.array([[0.5]])]
    g, ls = nn.gradients(x, y, w, ["linear"], "mse", 2.0)
    assert ls / 2 == pytest.approx(0.625)
    assert g[0][0, 0] == pytest.approx(-2.5)


@pytest.mark.parametrize("opt,expected", [("sgd", 0.95), ("momentum", 0.995),
                                          ("adabelief", 0.888889)])
def test_first_update(opt, expected):
    w = [np.array([[1.0]])]
    st = nn.new_state(opt, w)
    nn.update(opt, w, [np.array([[0.5]])], st, 0.1)
    assert w[0][0, 0] == pytest.approx(expected, rel=1e-6)


def test_seeded_initial_weights():
    w = nn.init_weights([4, 32, 1])
    assert w[0].ravel()[:4] == pytest.approx([0.049671, -0.013826, 0.064769, 0.152303], abs=1e-6)


def _replay(spark, val, patience, min_delta, guard, train=None):
    train = train or [None] * len(val)
    df = spark.createDataFrame([(val, train)], "v array<double>, t array<double>")
    return df.select(stop_replay("v", "t", patience, min_delta, guard).alias("r")).collect()[0]["r"]


def test_stop_replay_accepts_last_loss_not_running_min(spark):
    r = _replay(spark, [1.0, 0.94, 0.88], 10, 0.1, 0)
    assert r["best_epoch"] == 3 and r["stop_epoch"] is None


def test_stop_replay_constant_loss_guard(spark):
    r = _replay(spark, [1.0] * 40, 10, 0.0, 20)
    assert r["stop_epoch"] == 30 and r["best_epoch"] == 1


@pytest.mark.parametrize("h,expected", [([1, 0.5, 0.201, 0.2], 3), ([0.2, 0.5, 0.2], 3),
                                        ([0.3], 1), ([1, NAN], 2), ([], None), (None, None)])
def test_convergence_epoch(spark, h, expected):
    df = spark.createDataFrame([(None if h is None else [float(v) for v in h],)],
                               "h array<double>")
    assert df.select(convergence_epoch("h").alias("c")).collect()[0]["c"] == expected


def test_norm_loss(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 4.0), ("a", 6.0), ("b", 3.0), ("b", 3.0),
                                ("b", None)], "problem_name string, min_val_loss double")
    got = sorted((r["problem_name"], r["min_val_loss"], r["norm_loss"])
                 for r in R.with_norm_loss(df).collect() if r["min_val_loss"] is not None)
    assert [g[2] for g in got] == [0.0, 0.5, 1.0, 0.0, 0.0]


def test_best_group_ties_to_first_run(spark):
    df = spark.createDataFrame(
        [(5, "sgd", "A1", 10, 0.5), (1, "momentum", "A1", 10, 0.5)],
        "run_id long, optimizer string, architecture string, convergence int, norm_loss double")
    rows = {(r["dimension"], r["field"]): r["grp"] for r in R.best_group(df).collect()}
    assert rows[("optimizer", "mean_convergence")] == "momentum"


def _run_rows(spark, rows):
    from sweepforge.sources.tables import RUN_RECORDS
    names = [f.name for f in RUN_RECORDS.fields]
    base = {n: None for n in names}
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(tuple(d[n] for n in names))
    return spark.createDataFrame(out, RUN_RECORDS)


def test_matched_setting_with_two_optimizers_is_an_error(spark):
    import datetime as dt
    ts = dt.datetime(2026, 1, 1)
    runs = _run_rows(spark, [
        {"run_id": 1, "config_id": 7, "problem_name": "p", "architecture": "A1",
         "optimizer": "sgd", "batch": 16, "learning_rate": 0.1, "finished_at": ts,
         "train_loss_history": [1.0, 0.5], "val_loss_history": [1.0, 0.6]},
        {"run_id": 2, "config_id": 7, "problem_name": "p", "architecture": "A1",
         "optimizer": "Momentum_SGD ", "batch": 16, "learning_rate": 0.1, "finished_at": ts,
         "train_loss_history": [1.0, 0.4], "val_loss_history": [1.0, 0.5]}])
    setting = {"config_id": 7, "architecture": "A1", "learning_rate": 0.1, "batch": 16}
    with pytest.raises(ValueError):
        R.matched_comparison(runs, "optimizer", setting=setting)
    rows = R.matched_comparison(runs, "optimizer").collect()
    assert sorted((r["optimizer"], r["position"], r["complete"]) for r in rows) == [
        ("momentum", 2, False), ("sgd", 1, False)]
