"""Training jobs: orders, batches, gradients, update rules and full fits.

Full-batch jobs (``gradient_aggregate``, ``train_*``) start from the fixed
reference model (4 -> 3 tanh -> 1 sigmoid) on unscaled banknote features.
Fits with history train on the prepared (de-duplicated, split, standardised)
tables with mini-batches and early stopping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ordering as O
from ..operators import training as TR
from ..sources.tables import BANKNOTE_FEATURES, BUILDING_FEATURES
from .prepare import job_dir, prepared_classification, prepared_regression
from .scoring_jobs import fixed_network, scored_scans

FULL_BATCH_STEPS = 5
FULL_BATCH_LR = 0.1


def epoch_shuffle_order(spark: SparkSession, root: str, epochs=(1, 2, 3), seed: int = 42
                        ) -> DataFrame:
    return O.epoch_positions(scored_scans(spark, root), "scan_id", list(epochs), seed)


def minibatch_assignment(spark: SparkSession, root: str, batch_size: int = 16) -> DataFrame:
    pos = O.key_positions(scored_scans(spark, root).select("scan_id"), "scan_id")
    return O.minibatches(pos, batch_size).select("scan_id", "position", "batch_id")


def _labelled_scans(spark, root):
    return scored_scans(spark, root).where(F.col("class").isin(0, 1)).withColumn(
        "label", F.col("class").cast("double"))


def _weights_df(spark, weights, name: str) -> DataFrame:
    rows = [(k, int(i), int(j), float(w[i, j])) for k, w in enumerate(weights)
            for i in range(w.shape[0]) for j in range(w.shape[1])]
    return spark.createDataFrame(rows, f"layer int, i int, j int, {name} double")


def gradient_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Mean BCE gradient of every weight of the fixed model over all labelled scans."""
    grads, _loss, _n = TR.full_batch_gradient(_labelled_scans(spark, root), BANKNOTE_FEATURES,
                                              fixed_network(), "bce")
    return _weights_df(spark, grads, "grad")


def _train_rule(spark, root, optimizer):
    net = TR.train_full_batch(_labelled_scans(spark, root), BANKNOTE_FEATURES, fixed_network(),
                              "bce", optimizer, FULL_BATCH_LR, FULL_BATCH_STEPS)
    return _weights_df(spark, net.weights, "weight")


def train_sgd(spark: SparkSession, root: str) -> DataFrame:
    return _train_rule(spark, root, "sgd")


def train_momentum(spark: SparkSession, root: str) -> DataFrame:
    return _train_rule(spark, root, "momentum")


def train_adabelief(spark: SparkSession, root: str) -> DataFrame:
    return _train_rule(spark, root, "adabelief")


# ------------------------------------------------------------- full fits

def history_df(spark: SparkSession, results) -> DataFrame:
    rows = [(r.spec.run, e + 1, float(r.train_loss[e]), float(r.val_loss[e]),
             float(r.val_metric[e])) for r in results for e in range(len(r.val_loss))]
    return spark.createDataFrame(
        rows, "run int, epoch int, train_loss double, val_loss double, val_metric double")


def fit_on_prepared(prepared: DataFrame, key: str, features: list[str], specs,
                    shards: int | None = None):
    """Train ``specs`` on the split ``train`` with validation on ``val``."""
    train = prepared.where(F.col("split") == "train")
    val = prepared.where(F.col("split") == "val")
    return TR.fit_runs(train, val, features, key, specs, shards=shards)


def split_report(spark: SparkSession, prepared: DataFrame, features: list[str], result,
                 task: str) -> DataFrame:
    """Rows, loss and metric per split for one trained model."""
    out = []
    for split in ("train", "val", "test"):
        ev = TR.test_metrics(prepared.where(F.col("split") == split), features, [result])
        n, loss, metric = ev.get(result.spec.run, (0, None, None))
        out.append((split, int(n), loss, metric))
    if task == "classification":
        return spark.createDataFrame(out, "split string, rows bigint, bce double, accuracy double")
    rep = spark.createDataFrame(out, "split string, rows bigint, mse double, mae double")
    return rep


def _train_best(spark, root, task, out_dir=None, least_shards=TR.SHARDS):
    if task == "classification":
        b = prepared_classification(spark, root)
        key, feats, loss, out_act = "scan_id", BANKNOTE_FEATURES, "bce", "sigmoid"
    else:
        b = prepared_regression(spark, root)
        key, feats, loss, out_act = "building_id", BUILDING_FEATURES, "mse", "linear"
    spec = TR.RunSpec(run=0, sizes=[len(feats), 32, 1], activations=["sigmoid", out_act],
                      loss=loss, optimizer="adabelief", learning_rate=0.01, batch_size=64,
                      epochs=100, early_stopping=True, patience=10, min_delta=1e-4, guard=20)
    prepared = b["prepared"].persist()
    shards = TR.shard_count(prepared.where(F.col("split") == "train"), least_shards)
    result = fit_on_prepared(prepared, key, feats, [spec], shards)[0]
    out_dir = out_dir or job_dir(spark, f"train_best_{task}", root)
    _weights_df(spark, result.weights, "weight").write.mode("overwrite").parquet(
        f"{out_dir}/weights")
    history_df(spark, [result]).write.mode("overwrite").parquet(f"{out_dir}/history")
    b["stats"].to_df(spark).write.mode("overwrite").parquet(f"{out_dir}/scaler")
    rep = split_report(spark, prepared, feats, result, task)
    rep.write.mode("overwrite").parquet(f"{out_dir}/report")
    prepared.unpersist()
    return spark.read.parquet(f"{out_dir}/report"), shards


def train_best_classifier(spark: SparkSession, root: str) -> DataFrame:
    """4 -> 32 sigmoid -> 1 sigmoid, BCE, AdaBelief 0.01, batch 64, early stopping."""
    return _train_best(spark, root, "classification")[0]


def train_best_regressor(spark: SparkSession, root: str) -> DataFrame:
    """8 -> 32 sigmoid -> 1 linear, MSE, AdaBelief 0.01, batch 64, early stopping."""
    return _train_best(spark, root, "regression")[0]


def sharded_training(spark: SparkSession, root: str, shards: int = 4) -> DataFrame:
    """Both best-model fits with ``shards`` parameter-averaged row shards, more on large tables.

    Returns per task and split the rows, the loss (BCE or MSE) and the metric
    (accuracy or MAE) of the averaged model, with the shard count.
    """
    parts = []
    for task in ("classification", "regression"):
        report, used = _train_best(spark, root, task, least_shards=shards)
        parts.append(report.toDF("split", "rows", "loss", "metric")
                     .select(F.lit(task).alias("task"), "*", F.lit(used).alias("shards")))
    return parts[0].unionByName(parts[1])


def fit_with_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the first grid point of each task's first valid config on all its samples.

    Returns the per-epoch history: train loss, validation loss and accuracy
    (classification) or absolute error (regression).  The trained weights are
    written to ``weights`` under ``out_dir`` (task, layer, i, j, weight).
    """
    from .sweep import spec_from_grid_row, valid_grid
    out_dir = out_dir or job_dir(spark, "fit_with_history", root)
    grid = valid_grid(spark, root)
    history, weights = [], []
    for task, prepare, key, feats in (
            ("classification", prepared_classification, "scan_id", BANKNOTE_FEATURES),
            ("regression", prepared_regression, "building_id", BUILDING_FEATURES)):
        for g in (grid.where(F.col("task") == task).orderBy("config_id", "grid_pos")
                  .limit(1).collect()):
            prepared = prepare(spark, root, dedupe=g["preprocessing_enabled"],
                               scale=g["preprocessing_enabled"] and g["scale_features"])["prepared"]
            prepared = prepared.persist()
            result = fit_on_prepared(prepared, key, feats, [spec_from_grid_row(g, 0)])[0]
            prepared.unpersist()
            history += [(task, e + 1, float(a), float(b), float(c)) for e, (a, b, c) in enumerate(
                zip(result.train_loss, result.val_loss, result.val_metric))]
            weights += [(task, k, int(i), int(j), float(w[i, j]))
                        for k, w in enumerate(result.weights)
                        for i in range(w.shape[0]) for j in range(w.shape[1])]
    spark.createDataFrame(weights, "task string, layer int, i int, j int, weight double") \
        .write.mode("overwrite").parquet(f"{out_dir}/weights")
    return spark.createDataFrame(
        history, "task string, epoch int, train_loss double, val_loss double, val_metric double")
