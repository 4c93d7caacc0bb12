"""Scoring and evaluation jobs.

The fixed reference model used by several jobs maps the four banknote
features to three tanh units and then to one sigmoid unit, with weights
given by a closed formula (see :func:`~sweepforge.operators.scoring.formula_network`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import is_finite, is_missing, norm_name
from ..operators import metrics as M
from ..operators import runs as R
from ..operators import samples as S
from ..operators.evaluation import Samples, evaluate_models
from ..operators.scaling import fit_scaler
from ..operators.scoring import (Network, activation_table, dense_projection, formula_network, forward,
                                 model_rows, network_from_rows, score, stack_fits)
from ..sources.tables import (BANKNOTE_FEATURES, BANKNOTE_TARGET, BUILDING_FEATURES,
                              BUILDING_TARGET, read_table)
from ..streaming import quality_stream as QS
from .log_jobs import stream_source
from .prepare import TRAINING_CUTOFF, job_dir, prepared_classification

#: Table, key, features, target and classes of each task.
TASK_TABLES = {
    "classification": ("banknote_scans", "scan_id", BANKNOTE_FEATURES, BANKNOTE_TARGET, [0, 1]),
    "regression": ("building_surveys", "building_id", BUILDING_FEATURES, BUILDING_TARGET, None),
}

FIXED_SIZES = [4, 3, 1]
FIXED_ACTIVATIONS = ["tanh", "sigmoid"]


def fixed_network():
    return formula_network(FIXED_SIZES, FIXED_ACTIVATIONS)


def scored_scans(spark: SparkSession, root: str) -> DataFrame:
    """Banknote scans, one per scan_id, with every feature present (unscaled)."""
    scans = S.one_per_key(read_table(spark, root, "banknote_scans"), "scan_id")
    ok = None
    for c in BANKNOTE_FEATURES:
        ok = ~is_missing(c) if ok is None else ok & ~is_missing(c)
    return scans.where(ok)


def dense_layer_projection(spark: SparkSession, root: str) -> DataFrame:
    w0 = fixed_network().weights[0]
    return dense_projection(scored_scans(spark, root), BANKNOTE_FEATURES, w0, "z").select(
        "scan_id", "z")


def activation_transform(spark: SparkSession, root: str) -> DataFrame:
    scans = S.one_per_key(read_table(spark, root, "banknote_scans"), "scan_id")
    return activation_table(scans, "scan_id", BANKNOTE_FEATURES)


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    return score(scored_scans(spark, root), BANKNOTE_FEATURES, fixed_network(), ["scan_id"])


def checkpoint_run(spark: SparkSession, root: str) -> int | None:
    """Smallest run_id with saved weights whose config is a classification task."""
    runs = read_table(spark, root, "run_records").select("run_id", "config_id").distinct()
    tasks = R.config_tasks(read_table(spark, root, "experiment_configs"))
    ids = (read_table(spark, root, "model_weights").select("run_id").distinct()
           .join(runs, "run_id").join(tasks, "config_id")
           .where(F.col("task") == "classification"))
    row = ids.agg(F.min("run_id").alias("r")).collect()[0]
    return row["r"]


def checkpoint_network(spark: SparkSession, root: str, run_id: int) -> tuple[str, Network]:
    """Task and network of a run: its saved weights with the activations of its architecture."""
    rec = (R.current_records(read_table(spark, root, "run_records"),
                             ["config_id", "architecture"])
           .where(F.col("run_id") == F.lit(run_id)).select("config_id", "architecture")
           .collect())
    if not rec:
        raise ValueError(f"run {run_id} has no record")
    cfg = (read_table(spark, root, "experiment_configs")
           .where(F.col("config_id") == F.lit(rec[0]["config_id"])).collect())
    if not cfg:
        raise ValueError(f"run {run_id} has no config")
    cfg = cfg[0]
    arch = next((a for a in (cfg["architectures"] or []) if a["name"] == rec[0]["architecture"]),
                None)
    if arch is None:
        raise ValueError(f"architecture {rec[0]['architecture']!r} not in config")
    acts = [(layer["activation"] or "").strip().lower() for layer in arch["layers"]]
    weights = (read_table(spark, root, "model_weights").where(F.col("run_id") == F.lit(run_id))
               .select("layer", "i", "j", "weight").collect())  # one model: bounded
    return (cfg["task_type"] or "").strip().lower(), network_from_rows(weights, acts)


def score_with_checkpoint(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Score the run's task table with its saved weights and architecture.

    Features are standardised with mean and population std over the scored
    samples (one per id, every feature present).
    """
    task, net = checkpoint_network(spark, root, run_id)
    name, key, feats = TASK_TABLES["classification" if task == "classification" else "regression"][:3]
    samples = S.one_per_key(read_table(spark, root, name), key)
    for c in feats:
        samples = samples.where(~is_missing(c))
    stats = fit_scaler(samples, feats)
    scaled = stats.apply(samples).select(F.col(key).alias("sample_id"), *feats)
    return score(scaled, feats, net, ["sample_id"])


def batch_score_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    run_id = checkpoint_run(spark, root)
    if run_id is None:
        return spark.createDataFrame([], "sample_id bigint, score double")
    return score_with_checkpoint(spark, root, run_id)


def _predictions(spark, root, table="predictions"):
    return M.scored_rows(read_table(spark, root, table))


def _run_tasks(spark, root):
    runs = read_table(spark, root, "run_records").select("run_id", "config_id").distinct()
    tasks = R.config_tasks(read_table(spark, root, "experiment_configs"))
    return runs.join(tasks, "config_id").select("run_id", "task").distinct()


def _classification_metric(spark, root, name, term):
    """A metric of the classification runs; joined after averaging, so a run with very
    many predictions takes part as one row per split."""
    runs = _run_tasks(spark, root).where(F.col("task") == "classification").select("run_id")
    return M.metric_by_run(_predictions(spark, root), name, term).join(runs, "run_id")


def mse_by_run(spark: SparkSession, root: str) -> DataFrame:
    return M.metric_by_run(_predictions(spark, root), "mse",
                           M.squared_error("y_true", "y_pred"))


def mae_by_run(spark: SparkSession, root: str) -> DataFrame:
    return M.metric_by_run(_predictions(spark, root), "mae",
                           M.absolute_error("y_true", "y_pred"))


def bce_by_run(spark: SparkSession, root: str) -> DataFrame:
    return _classification_metric(spark, root, "bce", M.bce_term("y_true", "y_pred"))


def accuracy_by_run(spark: SparkSession, root: str) -> DataFrame:
    return _classification_metric(spark, root, "accuracy", M.correct("y_true", "y_pred"))


def heldout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return M.heldout_evaluation(_predictions(spark, root), _run_tasks(spark, root))


def choose_decision_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Each classifier's best threshold on validation rows, and what it gains on test rows."""
    current = R.current_records(read_table(spark, root, "run_records"), ["config_id"])
    tasks = R.config_tasks(read_table(spark, root, "experiment_configs"))
    classifiers = current.join(tasks.where(F.col("task") == "classification"), "config_id").select("run_id")
    return M.best_thresholds(_predictions(spark, root)).join(classifiers, "run_id", "left_semi")


def model_quality_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the classification samples, score with the fixed model, evaluate per split."""
    prep = prepared_classification(spark, root)["prepared"]
    scored = score(prep, BANKNOTE_FEATURES, fixed_network(), ["split", "label"])
    return M.split_quality(scored)


def _task_samples(spark: SparkSession, root: str) -> DataFrame:
    """``(task, sample_id, x_raw, x_scaled)`` for both sample tables.

    One row per id with every feature present; ``x_scaled`` standardises
    with the mean and population std of those rows.
    """
    out = None
    for task, (name, key, feats, _target, _classes) in TASK_TABLES.items():
        samples = S.one_per_key(read_table(spark, root, name), key)
        for c in feats:
            samples = samples.where(~is_missing(c))
        stats = fit_scaler(samples, feats)
        part = stats.apply(samples, "_z").select(
            F.lit(task).alias("task"), F.col(key).alias("sample_id"),
            F.array(*[F.col(c).cast("double") for c in feats]).alias("x_raw"),
            F.array(*[F.col(c + "_z") for c in feats]).alias("x_scaled"))
        out = part if out is None else out.unionByName(part)
    return out


def checkpoint_drift(spark: SparkSession, root: str) -> DataFrame:
    """Re-score every saved checkpoint on its run's test rows and compare.

    For each run with saved weights, a current record and a config with a
    known task, the checkpoint (layers from the weights, activations from
    the run's architecture in its config) scores the run's stored test rows
    (split ``test``, one per sample, target present) whose sample still has
    every feature.  Features are standardised when the run scaled them.
    Reports the rows scored, BCE or MSE and accuracy or MAE of the
    checkpoint, the metric of the stored predictions on the same rows, the
    recorded ``test_metric`` and ``metric_drift`` (checkpoint minus
    recorded).  ``fits`` is false when the layer shapes do not chain from
    the task's features to one output; such runs get NULL checkpoint
    figures.

    Models are one row per run, joined by ``run_id`` once the test rows have
    their features, so weights never travel with the samples, and
    evaluated per row in generated code; adaptive execution broadcasts the
    model table only when its measured size is small.
    """
    recs = R.current_records(read_table(spark, root, "run_records"),
                             ["config_id", "architecture", "preprocessing_enabled",
                              "scale_features"])
    configs = read_table(spark, root, "experiment_configs")
    latest = (configs.groupBy("config_id")
              .agg(F.max_by(F.struct(norm_name("task_type").alias("task"), "architectures"),
                            F.col("submitted_at")).alias("c"))
              .select("config_id", "c.task", "c.architectures")
              .where(F.col("task").isin("classification", "regression")))
    arch = F.element_at(F.filter("architectures",
                                 lambda a: a["name"] == F.col("architecture")), 1)
    width = F.when(F.col("task") == "classification", F.lit(len(BANKNOTE_FEATURES))) \
        .otherwise(F.lit(len(BUILDING_FEATURES)))
    runs = (model_rows(read_table(spark, root, "model_weights"))
            .join(recs, "run_id").join(latest, "config_id")
            .select("run_id", "task", F.col("test_metric").alias("recorded_metric"),
                    F.coalesce(F.col("preprocessing_enabled") & F.col("scale_features"),
                               F.lit(False)).alias("scaled"),
                    "layers", F.transform(arch["layers"], lambda l: l["activation"]).alias("acts"))
            .withColumn("fits", stack_fits(F.col("layers"), F.col("acts"), width)))
    tests = (_predictions(spark, root, "checkpoint_predictions").where(norm_name("split") == F.lit("test"))
             .select("run_id", "sample_id", "y_true", "y_pred"))
    x = F.when(F.col("scaled"), F.col("x_scaled")).otherwise(F.col("x_raw"))
    p = F.when(F.col("fits"), forward(x, F.col("layers"), F.col("acts")))
    cls = F.col("task") == F.lit("classification")
    y, q = F.col("y_true"), F.col("y_pred")
    scored = (tests.join(runs.select("run_id", "task"), "run_id")
              .join(_task_samples(spark, root), ["task", "sample_id"])
              .join(runs.select("run_id", "scaled", "fits", "layers", "acts"), "run_id")
              .select("run_id", "y_true", "y_pred", "task", p.alias("p")))
    pc = F.col("p")
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.when(cls, M.bce_term(y, pc)).otherwise(M.squared_error(y, pc)))
        .alias("checkpoint_loss"),
        F.avg(F.when(pc.isNotNull(), F.when(cls, M.correct(y, pc))
                     .otherwise(M.absolute_error(y, pc)))).alias("checkpoint_metric"),
        F.avg(F.when(cls, M.correct(y, q)).otherwise(M.absolute_error(y, q)))
        .alias("stored_metric"))
    return (runs.select("run_id", "task", "fits", "recorded_metric")
            .join(per_run, "run_id", "left")
            .select("run_id", "task", "fits",
                    F.coalesce(F.col("test_rows"), F.lit(0)).alias("test_rows"),
                    "checkpoint_loss", "checkpoint_metric", "stored_metric", "recorded_metric",
                    (F.col("checkpoint_metric") - F.col("recorded_metric")).alias("metric_drift")))


def evaluate_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Test every saved checkpoint on all current samples of its task; name each problem's best.

    Features are standardised with their mean and population std over those
    samples. ``best`` marks the highest accuracy or lowest error among a
    problem's runs with a finite loss, ties to the smaller run id.
    """
    samples = {}
    for task, (name, key, feats, target, classes) in TASK_TABLES.items():
        valid = S.valid_rows(S.one_per_key(read_table(spark, root, name), key), feats, target, classes)
        valid = valid.select(*feats, F.col(target).cast("double").alias("label")).checkpoint()
        samples[task] = Samples(fit_scaler(valid, feats).apply(valid), feats)
    records = R.current_records(read_table(spark, root, "run_records"),
                                ["config_id", "problem_name", "architecture"])
    configs = read_table(spark, root, "experiment_configs").select(
        "config_id", norm_name("task_type").alias("task"), "architectures").where(F.col("task").isin(*TASK_TABLES))
    layers = F.try_element_at(F.filter("architectures", lambda a: a["name"] == F.col("architecture")), F.lit(1))["layers"]
    cells = read_table(spark, root, "model_weights").groupBy("run_id").agg(
        F.collect_list(F.struct("layer", "i", "j", "weight")).alias("cells"))
    models = (cells.join(records, "run_id").join(configs, "config_id").withColumn("_layers", layers)
              .select("run_id", "problem_name", "task", F.col("_layers.units").alias("units"),
                      F.col("_layers.activation").alias("activations"), "cells")
              .checkpoint())  # every block of models reads it again
    results = models.select("run_id", "problem_name", "task").join(evaluate_models(models, samples), "run_id").checkpoint()
    quality = F.when(F.col("task") == "classification", F.col("metric")).otherwise(-F.col("metric"))
    best = (results.where(is_finite("loss")).groupBy("problem_name")
            .agg(F.max_by("run_id", F.struct(quality, -F.col("run_id"))).alias("_best")))
    return (results.join(best, "problem_name", "left")
            .select("run_id", "problem_name", "task", "rows", "loss", "metric",
                    F.coalesce(F.col("run_id") == F.col("_best"), F.lit(False)).alias("best")))


def stream_model_quality_by_day(spark: SparkSession, root: str, out: str | None = None,
                                fitted_before: str = TRAINING_CUTOFF) -> DataFrame:
    """Accuracy and BCE of the first saved classifier per capture day, from streamed scans.

    Features are standardised with the valid scans captured before
    ``fitted_before``. Fails without such scans or without a saved classifier.
    """
    out = out or job_dir(spark, "quality_stream", root)

    def make() -> QS.Monitor:
        run_id = checkpoint_run(spark, root)
        if run_id is None:
            raise ValueError("no saved classifier to watch")
        scans = S.valid_rows(S.one_per_key(read_table(spark, root, "banknote_scans"), "scan_id"),
                             BANKNOTE_FEATURES, BANKNOTE_TARGET, [0, 1])
        known = scans.where(F.col("captured_at") < F.to_timestamp(F.lit(fitted_before)))
        return QS.Monitor(checkpoint_network(spark, root, run_id)[1], fit_scaler(known, BANKNOTE_FEATURES))

    QS.run_quality_stream(spark, stream_source(root, "banknote_scans"), out, QS.fixed_monitor(spark, out, make))
    return QS.daily_quality(spark, out)
