"""Jobs over run records: each reads the tables in ``root`` and returns a DataFrame.

These are the analysis side of a sweep: reduce records to the current one per
run, derive curve metrics, summarise by optimizer and architecture, and line
up matched runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runs as R
from ..session import work_path
from ..sources.tables import read_table
from .prepare import job_dir


def _runs(spark, root):
    return read_table(spark, root, "run_records")


def _configs(spark, root):
    return read_table(spark, root, "experiment_configs")


def load_run_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current canonical runs with task and a history consistency flag.

    Writes the table ``runs`` under ``out_dir``, and those of its runs whose
    histories are inconsistent to ``inconsistent_runs``.
    """
    out_dir = out_dir or job_dir(spark, "loaded_runs", root)
    R.load_runs(_runs(spark, root), _configs(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/runs")
    runs = spark.read.parquet(f"{out_dir}/runs")
    runs.where(~F.col("history_ok")).write.mode("overwrite").parquet(f"{out_dir}/inconsistent_runs")
    return runs


def loss_curve_table(spark: SparkSession, root: str) -> DataFrame:
    return R.loss_curve_table(_runs(spark, root))


def convergence_epoch(spark: SparkSession, root: str) -> DataFrame:
    return R.convergence_table(_runs(spark, root))


def derived_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.derived_metrics(_runs(spark, root))


def normalized_best_loss(spark: SparkSession, root: str) -> DataFrame:
    return R.normalized_loss_table(_runs(spark, root))


def runs_for_problem(spark: SparkSession, root: str, problem: str | None = "classification"
                     ) -> DataFrame:
    return R.runs_for_problem(_runs(spark, root), problem)


def task_group_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.task_group_summary(R.analysed_runs(_runs(spark, root)))


def combined_group_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.combined_group_summary(R.analysed_runs(_runs(spark, root)))


def preferred_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.preferred_order_summary(R.analysed_runs(_runs(spark, root)))


def best_group(spark: SparkSession, root: str) -> DataFrame:
    return R.best_group(R.analysed_runs(_runs(spark, root)))


def depth_effect_verdict(spark: SparkSession, root: str) -> DataFrame:
    return R.depth_effect_verdict(R.analysed_runs(_runs(spark, root)), _configs(spark, root))


def matched_optimizer_comparison(spark: SparkSession, root: str) -> DataFrame:
    return R.matched_comparison(_runs(spark, root), "optimizer")


def matched_depth_comparison(spark: SparkSession, root: str) -> DataFrame:
    return R.matched_comparison(_runs(spark, root), "architecture")


def matched_learning_rate_comparison(spark: SparkSession, root: str) -> DataFrame:
    return R.matched_comparison(_runs(spark, root), "learning_rate")


def pairwise_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return R.pairwise_verdicts(_runs(spark, root))


def matched_run_curves(spark: SparkSession, root: str, factor: str | None = None,
                       setting: dict | None = None) -> DataFrame:
    """Loss curves of matched runs side by side, for one comparison or for all."""
    return R.matched_curves(_runs(spark, root), factor, setting)


def sweep_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.sweep_totals(_runs(spark, root))


def sweep_convergence_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Share of early stops and spread of best validation losses per config."""
    return R.sweep_convergence_by_config(_runs(spark, root))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return R.run_leaderboard(_runs(spark, root), _configs(spark, root))


def record_consistency_audit(spark: SparkSession, root: str,
                             review_path: str | None = None) -> DataFrame:
    """Audit every current record and write the failing runs to a review table."""
    audit = R.record_consistency_audit(_runs(spark, root))
    failing = audit.where(~(F.col("lengths_ok") & F.col("stop_flag_ok")
                            & F.col("best_ok") & F.col("earliest_stop_ok")))
    failing.write.mode("overwrite").parquet(
        review_path or work_path(spark, "jobs", "runs_to_review", unique=True))
    return audit


def canonical_optimizer_names(spark: SparkSession, root: str) -> DataFrame:
    return R.canonical_optimizer_names(_runs(spark, root),
                                       read_table(spark, root, "epoch_log"))


def analyze_runs_report(spark: SparkSession, root: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Summaries per problem and across problems, plus the three verdicts.

    The summary, the best-group table (fastest and lowest-loss optimizer and
    architecture) and the depth verdict are written under ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "runs_report", root)
    analysed = R.analysed_runs(_runs(spark, root)).persist()
    R.all_scope_summary(analysed).write.mode("overwrite").parquet(f"{out_dir}/summary")
    R.best_group(analysed).write.mode("overwrite").parquet(f"{out_dir}/best_group")
    R.depth_effect_verdict(analysed, _configs(spark, root)).write.mode(
        "overwrite").parquet(f"{out_dir}/depth_verdict")
    analysed.unpersist()
    return spark.read.parquet(f"{out_dir}/summary")


def compare_matched_runs_report(spark: SparkSession, root: str, config_id: int | None = None
                                ) -> DataFrame:
    """Matched runs of all three factors with their curves and verdicts.

    One row per run in a matched group of any factor: the factor, the group
    completeness, position, convergence and final losses, for paired factors
    the verdict of the pair the run belongs to, and the run's loss per epoch
    (``train_curve``, ``val_curve``).  ``config_id`` asks for one setting only.
    """
    runs = _runs(spark, root)
    parts = []
    for factor in ("optimizer", "architecture", "learning_rate"):
        m = R.matched_comparison(runs, factor)
        parts.append(m.select(
            F.lit(factor).alias("factor"), "run_id", "config_id",
            F.col(factor).cast("string").alias("level"), "position", "complete",
            "convergence", "final_train_loss", "final_val_loss"))
    lined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    v = R.pairwise_verdicts(runs)
    sides = (v.select("factor", F.col("first_run_id").alias("run_id"), "conv_winner",
                      "train_winner", "val_winner")
             .unionByName(v.select("factor", F.col("second_run_id").alias("run_id"),
                                   "conv_winner", "train_winner", "val_winner")))
    if config_id is not None:
        lined = lined.where(F.col("config_id") == F.lit(config_id))
    curves = R.current_records(runs, ["train_loss_history", "val_loss_history"]).select(
        "run_id", F.col("train_loss_history").alias("train_curve"),
        F.col("val_loss_history").alias("val_curve"))
    return lined.join(sides, ["factor", "run_id"], "left").join(curves, "run_id", "left")
