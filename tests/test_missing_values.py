"""Rules for missing values, time zones and interrupted writes, on hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F
from sweepforge.operators import metrics as M
from sweepforge.operators import runs as R
from sweepforge.plans import prepare
from sweepforge.sources.tables import BANKNOTE_SCANS, RUN_RECORDS, read_table


def test_missing_stop_setting_fails_its_check(spark):
    base = {"epochs_ran": 30, "epochs": 50, "early_stopping": True, "min_epochs_before_early_stop": 10, "patience": 5}
    cases = {1: {}, 2: {"epochs": None}, 3: {"patience": None}, 4: {"early_stopping": False},
             5: {"early_stopping": False, "patience": None}, 6: {"epochs_ran": 12}}
    rows = [base | {"run_id": i} | c for i, c in cases.items()]
    runs = spark.createDataFrame([tuple(r.get(c) for c in RUN_RECORDS.names) for r in rows], RUN_RECORDS)
    out = {r.run_id: r.earliest_stop_ok for r in R.record_consistency_audit(runs).collect()}
    assert out == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False}


def test_missing_prediction_has_no_cross_entropy(spark):
    rows = spark.createDataFrame([(1.0, None), (1.0, 0.5)], "y double, p double")
    got = [r[0] for r in rows.select(M.bce_term("y", "p")).collect()]
    assert got[0] is None and abs(got[1] - math.log(2)) < 1e-12


def test_fitting_rows_do_not_follow_the_session_time_zone(spark, sf001):
    want = sorted(map(str, prepare.standardize_features(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(str, prepare.standardize_features(spark, sf001).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ingest_over_a_half_written_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{out}/clean/_temporary")
    clean = prepare.ingest_classification_samples(spark, sf001, out)
    keys = read_table(spark, sf001, "banknote_scans").select(F.countDistinct("scan_id")).first()[0]
    assert 0 < clean.count() <= keys and set(clean.columns) == set(BANKNOTE_SCANS.names)
    assert prepare.ingest_classification_samples(spark, sf001, out).count() == clean.count()
