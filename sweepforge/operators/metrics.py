"""Loss and metric aggregates over scored rows.

All metrics are plain grouped aggregates (partial + final), so any number of
runs and splits are evaluated in one pass.  NaN predictions propagate into
the losses; probabilities are clipped before logarithms; a NaN probability
is never class 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import col_

BCE_EPS = 1e-12
THRESHOLD = 0.5


def clip_probability(p) -> Column:
    p = col_(p)
    return F.when(F.isnan(p) | p.isNull(), p).otherwise(
        F.least(F.greatest(p, F.lit(BCE_EPS)), F.lit(1.0 - BCE_EPS)))


def bce_term(y, p) -> Column:
    q = clip_probability(p)
    y = col_(y)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def predicted_class(p, threshold: float = THRESHOLD) -> Column:
    p = col_(p)
    return F.when(~F.isnan(p) & (p >= F.lit(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def correct(y, p, threshold: float = THRESHOLD) -> Column:
    return (predicted_class(p, threshold) == col_(y)).cast("double")


def squared_error(y, p) -> Column:
    d = col_(y) - col_(p)
    return d * d


def absolute_error(y, p) -> Column:
    return F.abs(col_(y) - col_(p))


def scored_rows(predictions: DataFrame) -> DataFrame:
    """Stored predictions, one per (run_id, sample_id), without NULL targets."""
    return (predictions.dropDuplicates(["run_id", "sample_id"])
            .where(F.col("y_true").isNotNull()))


def metric_by_run(rows: DataFrame, name: str, term: Column) -> DataFrame:
    return (rows.groupBy("run_id", "split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias(name)))


def heldout_evaluation(rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """Loss and task metric per (run_id, split), with ``tasks`` giving each run's task.

    Both tasks' figures are averaged first and the run's own are picked after
    the join, so the join sees one row per run and split, never the predictions.
    """
    y, p = F.col("y_true"), F.col("y_pred")
    per_split = rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(bce_term(y, p)).alias("bce"),
        F.avg(correct(y, p)).alias("accuracy"), F.avg(squared_error(y, p)).alias("mse"),
        F.avg(absolute_error(y, p)).alias("mae"))
    cls = F.col("task") == "classification"
    return per_split.join(tasks, "run_id").select(
        "run_id", "split", "task", "rows", F.when(cls, F.col("bce")).otherwise(F.col("mse")).alias("loss"),
        F.when(cls, F.col("accuracy")).otherwise(F.col("mae")).alias("metric"))


def split_quality(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows, BCE and accuracy per split of a scored classification table."""
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(bce_term(label, score)).alias("bce"),
                 F.avg(correct(label, score)).alias("accuracy")))


def split_regression_quality(scored: DataFrame, label: str = "label",
                             score: str = "score") -> DataFrame:
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(squared_error(label, score)).alias("mse"),
                 F.avg(absolute_error(label, score)).alias("mae")))


def best_thresholds(rows: DataFrame) -> DataFrame:
    """The decision threshold with the highest validation accuracy, per run.

    Candidates are 0.5 and every validation prediction; ties go to 0.5, else
    to the smallest.  Test rows are only measured at the chosen threshold.

    Lowering the threshold to ``p`` turns the rows at ``p`` into class 1: right
    for class 1, wrong for class 0.  A running sum of (ones - zeros) from the
    highest prediction down is therefore each candidate's gain over calling
    all rows class 0.  It runs inside buckets of the log-odds, on top of the
    buckets above, so a run with very many predictions spreads over tasks.
    """
    y, p = F.col("y_true"), F.col("y_pred")
    rows = rows.where(y.isNotNull() & p.isNotNull() & F.col("split").isin("val", "test"))
    val, test = F.col("split") == "val", F.col("split") == "test"
    gain = F.when(y == 1, 1).when(y == 0, -1).otherwise(0)
    odds = F.when(p <= 0, F.lit(-50000.0)).when(p >= 1, F.lit(50000.0)).otherwise(F.log(p / (1 - p)) * 64)
    values = (rows.where(~F.isnan(p)).groupBy("run_id", F.floor(odds).alias("_b"), "y_pred")
              .agg(F.count(F.when(val, 1)).alias("_seen"),
                   F.coalesce(F.sum(F.when(val, gain)), F.lit(0)).alias("_val"),
                   F.coalesce(F.sum(F.when(test, gain)), F.lit(0)).alias("_test")))
    above = Window.partitionBy("run_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (values.groupBy("run_id", "_b").agg(F.sum("_val").alias("_val"), F.sum("_test").alias("_test"))
               .select("run_id", "_b", F.coalesce(F.sum("_val").over(above), F.lit(0)).alias("_val_above"),
                       F.coalesce(F.sum("_test").over(above), F.lit(0)).alias("_test_above")))
    down = Window.partitionBy("run_id", "_b").orderBy(F.desc("y_pred")).rowsBetween(Window.unboundedPreceding, 0)
    best = (values.join(buckets, ["run_id", "_b"])
            .select("run_id", "y_pred", "_seen", (F.col("_val_above") + F.sum("_val").over(down)).alias("_val"),
                    (F.col("_test_above") + F.sum("_test").over(down)).alias("_test"))
            .where("_seen > 0").groupBy("run_id")
            .agg(F.max_by(F.struct("y_pred", "_val", "_test"), F.struct("_val", -F.col("y_pred"))).alias("_best")))
    hit = correct(y, p)
    totals = rows.groupBy("run_id").agg(
        F.count(F.when(val, 1)).alias("val_rows"), F.count(F.when(test, 1)).alias("test_rows"),
        F.count(F.when(val & (y == 0), 1)).alias("_val_zeros"), F.count(F.when(test & (y == 0), 1)).alias("_test_zeros"),
        F.sum(F.when(val, hit)).alias("_val_default"), F.sum(F.when(test, hit)).alias("_test_default"))
    moved = F.coalesce(F.col("_best._val") + F.col("_val_zeros") > F.col("_val_default"), F.lit(False))
    return totals.where("val_rows > 0").join(best, "run_id", "left").select(
        "run_id", F.when(moved, F.col("_best.y_pred")).otherwise(F.lit(THRESHOLD)).alias("threshold"),
        (F.when(moved, F.col("_best._val") + F.col("_val_zeros")).otherwise(F.col("_val_default"))
         / F.col("val_rows")).alias("val_accuracy"), "test_rows",
        F.when(F.col("test_rows") > 0, F.when(moved, F.col("_best._test") + F.col("_test_zeros"))
               .otherwise(F.col("_test_default")) / F.col("test_rows")).alias("test_accuracy"),
        F.when(F.col("test_rows") > 0, F.col("_test_default") / F.col("test_rows")).alias("default_test_accuracy"))
