"""Streams match their batch results across restarts; sinks round-trip exactly."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from sweepforge.operators import nn
from sweepforge.operators.runs import current_records
from sweepforge.operators.scaling import ScalerStats
from sweepforge.operators.scoring import Network
from sweepforge.sources import run_store
from sweepforge.sources.tables import EPOCH_LOG, RUN_RECORDS, read_table
from sweepforge.streaming import changelog
from sweepforge.streaming import epoch_stream as ES
from sweepforge.streaming import quality_stream as QS
from sweepforge.streaming import scan_stream as SS

from .compare import assert_same_rows


def _split_files(spark, df, n, folder):
    """Write ``df`` as ``n`` Parquet files and return their paths in order."""
    tmp = os.path.join(folder, "_all")
    df.repartition(n).write.parquet(tmp)
    return sorted(os.path.join(tmp, f) for f in os.listdir(tmp) if f.endswith(".parquet"))


def _feed(files, src, upto):
    os.makedirs(src, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(src, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_scan_counts_stream(spark, sf001):
    scans = read_table(spark, sf001, "banknote_scans")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_files(spark, scans.union(scans.limit(50)), 4, work)
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    _feed(files, src, 2)
    SS.run_scan_stream(spark, src, out, files_per_trigger=1)
    _feed(files, src, 4)
    SS.run_scan_stream(spark, src, out, files_per_trigger=1)
    got = {r["day"]: (r["scans"], r["class_1"]) for r in SS.daily_counts(spark, out).collect()}
    feats = ["variance", "skewness", "curtosis", "entropy"]
    ok = scans.dropDuplicates(["scan_id"]).where(F.col("class").isin(0, 1))
    for c in feats:
        ok = ok.where(F.col(c).isNotNull() & ~F.isnan(c))
    want = {}
    for r in ok.collect():
        d = r["captured_at"].date()
        s, c = want.get(d, (0, 0))
        want[d] = (s + 1, c + (r["class"] == 1))
    assert got == want


def test_compacted_logs_and_tables_read_the_same(spark, sf001, monkeypatch):
    """With a snapshot after every run, histories, activity, alerts and counts stay as they are."""
    log, scans = read_table(spark, sf001, "epoch_log"), read_table(spark, sf001, "banknote_scans")
    configs = read_table(spark, sf001, "experiment_configs")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs = _split_files(spark, log, 4, work)
    deliveries = _split_files(spark, scans, 4, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = []
    for after in (0, 1000):
        monkeypatch.setattr(changelog, "COMPACT_AFTER", after)
        out = os.path.join(work, f"out-{after}")
        for n in (2, 3, 4):
            _feed(logs, f"{out}/logs", n)
            _feed(deliveries, f"{out}/scans", n)
            ES.run_history_stream(spark, f"{out}/logs", f"{out}/history", files_per_trigger=1)
            ES.run_stop_monitor(spark, f"{out}/logs", f"{out}/monitor", configs, files_per_trigger=1)
            SS.run_scan_stream(spark, f"{out}/scans", f"{out}/counts", files_per_trigger=1)
        snapshots = [n for t in ("history/changes", "history/activity", "monitor/alerts", "counts/scans") for n in os.listdir(f"{out}/{t}") if n.startswith("snapshot=")]
        assert len(snapshots) == (12 if after == 0 else 0)
        # A snapshot that was not finished is ignored.
        os.makedirs(f"{out}/history/changes/snapshot=0000000099")
        found.append([sorted(map(repr, t.collect())) for t in (ES.history_table(spark, f"{out}/history"), ES.activity_table(spark, f"{out}/history"),
                                                              ES.alerts_table(spark, f"{out}/monitor"), SS.daily_counts(spark, f"{out}/counts"))])
    assert all(found[0]) and found[0] == found[1]


def test_compacted_results_table(spark, sf001, monkeypatch):
    records = read_table(spark, sf001, "run_records")
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "results")
    monkeypatch.setattr(run_store, "COMPACT_AFTER", 2)
    days = len(run_store.batch_days(records))
    assert run_store.upsert_daily(records, table, stop_after=4, days_per_job=1) == 4
    assert len(run_store._commits(spark, table)) == 1
    assert run_store.upsert_daily(records, table) == days - 4 and run_store.upsert_daily(records, table) == 0
    want = current_records(records)
    assert sorted(map(repr, run_store.read_current(spark, table, RUN_RECORDS).collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("hidden", [3, 400])
def test_quality_stream_counts_each_scan_once(spark, sf001, hidden):
    scans = read_table(spark, sf001, "banknote_scans")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_files(spark, scans.union(scans.limit(50)), 4, work)
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    rng = np.random.default_rng(1)
    weights = [rng.normal(size=(4, hidden)), rng.normal(size=(hidden, 1))]
    feats = ["variance", "skewness", "curtosis", "entropy"]
    made = []

    def monitor():
        made.append(1)
        return QS.Monitor(Network(weights, ["tanh", "sigmoid"]), ScalerStats(feats, dict.fromkeys(feats, 0.5), dict.fromkeys(feats, 2.0)))

    for n in (2, 4, 4):  # a stop after two files, then the late rest, then nothing new
        _feed(files, src, n)
        QS.run_quality_stream(spark, src, out, QS.fixed_monitor(spark, out, monitor), files_per_trigger=1)
    assert len(made) == 1

    rows = scans.toPandas().drop_duplicates("scan_id").dropna(subset=feats)
    rows = rows[rows["class"].isin([0, 1])]
    rows["p"] = nn.predict((rows[feats].to_numpy() - 0.5) / 2, weights, ["tanh", "sigmoid"])[:, 0]
    rows["loss"] = nn.loss_terms("bce", rows["class"], rows["p"])
    rows["hit"] = (rows["p"] >= 0.5) == (rows["class"] == 1)
    want = rows.groupby(rows["captured_at"].dt.date).agg(scans=("hit", "size"), accuracy=("hit", "mean"), bce=("loss", "mean"))
    got = {r.day: r for r in QS.daily_quality(spark, out).collect()}
    assert set(got) == set(want.index)
    for day, w in want.iterrows():
        assert got[day].scans == w.scans and got[day].accuracy == pytest.approx(w.accuracy) and got[day].bce == pytest.approx(w.bce)


def test_upsert_resumes_and_replays(spark, sf001):
    records = read_table(spark, sf001, "run_records")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(work, "results")
    first = run_store.upsert_daily(records, table, stop_after=5)
    assert first == 5
    rest = run_store.upsert_daily(records, table, days_per_job=20)
    assert rest > 0
    assert run_store.upsert_daily(records, table) == 0
    got = run_store.read_current(spark, table, RUN_RECORDS)
    want = current_records(records)
    cols = ["run_id", "finished_at", "test_metric", "epochs_ran"]
    assert_same_rows(got.select(*cols).collect(), _rows(want.select(*cols)), cols)
    late = records.limit(1).withColumns({"run_id": F.lit(10**9).cast("long"), "test_metric": F.lit(0.25)})
    assert run_store.upsert_daily(records.unionByName(late), table) == 0
    stored = run_store.read_current(spark, table, RUN_RECORDS).where("run_id = 1000000000").collect()
    assert [r.test_metric for r in stored] == [0.25]
    assert run_store.merge_late(records.unionByName(late), table) == 0
    want = current_records(records.unionByName(late))
    day = run_store.batch_days(records)[0]
    run_store.merge_batch(records, table, day)
    again = run_store.read_current(spark, table, RUN_RECORDS)
    assert_same_rows(again.select(*cols).collect(), _rows(want.select(*cols)), cols)


@pytest.mark.parametrize("name", ["epoch_log"])
def test_epoch_log_schema_declared(spark, sf001, name):
    assert read_table(spark, sf001, name).schema == EPOCH_LOG
