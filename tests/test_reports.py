"""Reports over a sweep's runs and fits that keep their weights."""

from __future__ import annotations

from pyspark.sql import functions as F

from sweepforge.operators.metrics import heldout_evaluation
from sweepforge.plans import run_reports
from sweepforge.plans.run_reports import compare_matched_runs_report
from sweepforge.plans.training_jobs import fit_with_history


def test_heldout_evaluation_picks_the_task_of_each_run(spark):
    rows = spark.createDataFrame(
        [(1, "test", 1.0, 0.5), (1, "test", 0.0, 0.5), (2, "test", 3.0, 1.0), (3, "test", 1.0, 1.0)],
        "run_id long, split string, y_true double, y_pred double")
    tasks = spark.createDataFrame([(1, "classification"), (2, "regression")], "run_id long, task string")
    found = {r.run_id: (r.rows, round(r.loss, 6), r.metric) for r in heldout_evaluation(rows, tasks).collect()}
    assert found == {1: (2, 0.693147, 0.5), 2: (1, 4.0, 2.0)}


def test_matched_runs_come_with_their_curves(spark, sf001):
    report = compare_matched_runs_report(spark, sf001)
    one = report.agg(F.min("config_id")).first()[0]
    rows = compare_matched_runs_report(spark, sf001, config_id=one).collect()
    assert rows and {r.config_id for r in rows} == {one}
    assert all(r.train_curve is not None for r in rows if r.final_train_loss is not None)
    assert len(rows) == report.where(F.col("config_id") == one).count()


def test_fit_keeps_weights_and_history_of_both_tasks(spark, sf001, tmp_path):
    history = fit_with_history(spark, sf001, str(tmp_path)).collect()
    weights = spark.read.parquet(f"{tmp_path}/weights")
    assert {r.task for r in history} == {"classification", "regression"}
    assert {r.task for r in weights.select("task").distinct().collect()} == {"classification", "regression"}
    assert weights.where("weight is null or isnan(weight)").count() == 0


def test_run_reports_write_their_tables(spark, sf001, tmp_path):
    runs = run_reports.load_run_records(spark, sf001, str(tmp_path / "loaded"))
    bad = spark.read.parquet(str(tmp_path / "loaded" / "inconsistent_runs"))
    assert runs.count() and sorted(r.run_id for r in bad.collect()) == sorted(r.run_id for r in runs.collect() if not r.history_ok)
    summary = run_reports.analyze_runs_report(spark, sf001, str(tmp_path / "report"))
    best = spark.read.parquet(str(tmp_path / "report" / "best_group")).collect()
    depth = spark.read.parquet(str(tmp_path / "report" / "depth_verdict")).collect()
    assert summary.count() and sorted(map(repr, best)) == sorted(map(repr, run_reports.best_group(spark, sf001).collect()))
    assert depth == run_reports.depth_effect_verdict(spark, sf001).collect()
