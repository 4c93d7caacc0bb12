"""Laws the preparation, ordering and sweep jobs promise, on the small tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sweepforge.operators import split as SP
from sweepforge.plans import prepare, training_jobs
from sweepforge.sources.tables import BANKNOTE_FEATURES, BUILDING_FEATURES, read_table


def _sizes(df, by=None):
    cols = ["split"] + ([by] if by else [])
    return {tuple(r[c] for c in cols): r["count"] for r in df.groupBy(*cols).count().collect()}


def test_classification_preparation_laws(spark, sf01):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    prep = prepare.prepare_classification_splits(spark, sf01, out_dir=out)
    valid = prepare.valid_banknote_samples(spark, sf01)
    counts = {r["class"]: r["count"] for r in valid.groupBy("class").count().collect()}
    quotas = SP.stratified_quotas(counts)
    got = _sizes(prep.withColumn("class", F.col("label").cast("int")), "class")
    for c, (tr, va, te) in quotas.items():
        assert (got[("train", c)], got[("val", c)], got[("test", c)]) == (tr, va, te)
    assert prep.select("scan_id").distinct().count() == prep.count() == sum(counts.values())
    train = prep.where("split = 'train'")
    stats = train.agg(*[F.avg(f).alias(f"m_{f}") for f in BANKNOTE_FEATURES],
                      *[F.stddev_pop(f).alias(f"s_{f}") for f in BANKNOTE_FEATURES]).collect()[0]
    for f in BANKNOTE_FEATURES:
        assert abs(stats[f"m_{f}"]) < 1e-9 and stats[f"s_{f}"] == pytest.approx(1.0, rel=1e-9)
    assert spark.read.parquet(f"{out}/scaler").count() == 4
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0


def test_regression_preparation_sizes(spark, sf01):
    prep = prepare.prepare_regression_splits(spark, sf01,
                                             out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    n = prep.count()
    tr, va, te = SP.holdout_sizes(n)
    s = _sizes(prep)
    assert (s[("train",)], s[("val",)], s[("test",)]) == (tr, va, te)
    assert prep.columns == ["building_id", "split", *BUILDING_FEATURES, "label"]


def test_unscaled_preparation_keeps_every_valid_row(spark, sf01):
    prep = prepare.prepare_unscaled_splits(spark, sf01,
                                           out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = read_table(spark, sf01, "banknote_scans")
    ok = raw.where(F.col("class").isin(0, 1))
    for c in BANKNOTE_FEATURES:
        ok = ok.where(F.col(c).isNotNull() & ~F.isnan(c))
    want = sorted((r["scan_id"], *[r[c] for c in BANKNOTE_FEATURES], float(r["class"]))
                  for r in ok.collect())
    got = sorted((r["scan_id"], *[r[c] for c in BANKNOTE_FEATURES], r["label"])
                 for r in prep.collect())
    assert got == want


def test_held_out_rows_never_change_statistics(spark, sf001):
    base = prepare.standardize_features(spark, sf001)
    cutoff = F.to_timestamp(F.lit(prepare.TRAINING_CUTOFF))
    surveys = read_table(spark, sf001, "building_surveys")
    # Change every held-out (late) survey's features; training rows must keep their values.
    changed = surveys.withColumn(
        "Surface_Area", F.when(F.col("surveyed_at") >= cutoff, F.col("Surface_Area") * 3)
        .otherwise(F.col("Surface_Area")))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changed.write.parquet(os.path.join(root, "building_surveys.parquet"))
    other = prepare.standardize_features(spark, root)
    early = surveys.where(F.col("surveyed_at") < cutoff).select("building_id")
    a = {r["building_id"]: r["Wall_Area"] for r in base.join(early, "building_id").collect()}
    b = {r["building_id"]: r["Wall_Area"] for r in other.join(early, "building_id").collect()}
    common = set(a) & set(b)
    assert common and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in common)


def test_epoch_orders_are_permutations(spark, sf001):
    pos = training_jobs.epoch_shuffle_order(spark, sf001)
    n = pos.where("epoch = 1").count()
    per = pos.groupBy("epoch").agg(F.min("position").alias("lo"), F.max("position").alias("hi"),
                                   F.countDistinct("position").alias("k")).collect()
    assert all((r["lo"], r["hi"], r["k"]) == (1, n, n) for r in per)
    e1 = {r["scan_id"]: r["position"] for r in pos.where("epoch = 1").collect()}
    e2 = {r["scan_id"]: r["position"] for r in pos.where("epoch = 2").collect()}
    assert e1 != e2
    again = training_jobs.epoch_shuffle_order(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pos.collect()))
