"""Structured Streaming jobs over the per-epoch metrics log.

The ingest stream reduces each micro-batch to its winning row per
(run_id, epoch) and appends it to a change log; the history table, live run
status and optimizer summary are reductions of that log.  The early-stop
monitor keeps the state of the stop rule for each run and carries it on over
the epochs of each micro-batch.  Late rows are applied like any other (no
watermark drops them); only they make a run's curve be walked again from its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.curves import STOP_FOLD, stop_fold
from ..operators import epoch_log as E
from ..sources.tables import EPOCH_LOG
from .changelog import batch_path, compact_log, latest_rows, read_log, run_available, write_batch


def epoch_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The epoch log files under ``path`` (a folder or a glob) as a stream."""
    r = spark.readStream.schema(EPOCH_LOG)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)


def _history_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(E.winning_epochs(batch), f"{out}/changes", batch_id)
        write_batch(_last_activity(batch), f"{out}/activity", batch_id)
    return handle


def run_history_stream(spark: SparkSession, source: str, out: str,
                       files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything available (resumes from its checkpoint)."""
    run_available(epoch_log_stream(spark, source, files_per_trigger), _history_handler(out),
                  f"{out}/_checkpoint")
    compact_log(spark, f"{out}/changes", EPOCH_LOG, E.winning_epochs)
    compact_log(spark, f"{out}/activity", ACTIVITY, _last_activity)


def history_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per (run_id, epoch): the winning row over every batch so far."""
    return E.winning_epochs(read_log(spark, f"{out}/changes", EPOCH_LOG))


ACTIVITY = T.StructType([T.StructField("run_id", T.LongType()),
                         T.StructField("logged_at", T.TimestampType()),
                         T.StructField("attempt", T.IntegerType())])


def _last_activity(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id").agg(F.max("logged_at").alias("logged_at"),
                                     F.max("attempt").alias("attempt"))


def activity_table(spark: SparkSession, out: str) -> DataFrame:
    return _last_activity(read_log(spark, f"{out}/activity", ACTIVITY))


def live_status(spark: SparkSession, out: str) -> DataFrame:
    """Progress, best finite validation loss, divergence and last activity per run."""
    act = activity_table(spark, out).select("run_id", "logged_at", "attempt")
    return E.run_status(history_table(spark, out), act)


def optimizer_summary(spark: SparkSession, out: str) -> DataFrame:
    return E.optimizer_summary(history_table(spark, out))


# --------------------------------------------------------- early stop alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("stop_epoch", T.IntegerType()),
    T.StructField("best_epoch", T.IntegerType()), T.StructField("best_val_loss", T.DoubleType())])


def stop_settings(configs: DataFrame) -> DataFrame:
    """(config_id, patience, min_delta, guard) for configs with every setting set."""
    ex = F.col("experiments")
    return (configs.select("config_id", ex["patience"].alias("patience"),
                           ex["min_delta"].alias("min_delta"),
                           ex["min_epochs_before_early_stop"].alias("guard"))
            .where(F.col("patience").isNotNull() & F.col("min_delta").isNotNull()
                   & F.col("guard").isNotNull()))


def stop_alerts(winners: DataFrame, settings: DataFrame) -> DataFrame:
    """Runs whose own settings stop them within their logged epochs."""
    curves = E.run_curves(winners)
    cfg = winners.groupBy("run_id").agg(F.max_by("config_id", "epoch").alias("config_id"))
    d = curves.join(cfg, "run_id").join(settings, "config_id")
    rep = E.replay_stopping(d, F.col("patience"), F.col("min_delta"), F.col("guard"))
    return (rep.where(F.col("stop_epoch").isNotNull())
            .select("run_id", F.col("stop_epoch").cast("int"), "best_epoch", "best_val_loss"))


_WATCHED = ("run_id", "epoch", "attempt", "config_id", "val_loss", "train_loss")
WATCHED_EPOCHS = T.StructType([EPOCH_LOG[c] for c in _WATCHED])
STOP_STATES = T.StructType([
    EPOCH_LOG["run_id"], EPOCH_LOG["config_id"],
    T.StructField("fold", STOP_FOLD), T.StructField("changed", T.BooleanType())])


def _watched_curves(epochs: DataFrame, known: DataFrame) -> DataFrame:
    """Per run of ``epochs`` its curve and config, and the state ``known`` of the run, if any."""
    config = epochs.groupBy("run_id").agg(F.max_by("config_id", "epoch").alias("config_id"))
    return E.run_curves(epochs).join(config, "run_id").join(known, "run_id", "left")


def _monitor_handler(out: str, settings: DataFrame):
    """Carry each run's stop state on over a micro-batch, and write the alerts that this changes.

    Only the batch's own epochs are walked. Runs that get an epoch at or before
    the last one walked, or another config, are walked again from their start.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(E.winning_epochs(batch.select(*_WATCHED)).select(*_WATCHED), f"{out}/epochs", batch_id)
        new = spark.read.schema(WATCHED_EPOCHS).parquet(batch_path(f"{out}/epochs", batch_id))
        # A batch that is replayed starts from the states before it.
        states = read_log(spark, f"{out}/states", STOP_STATES, with_batch=True).where(F.col("batch") < batch_id)
        known = latest_rows(states, "run_id").select(
            "run_id", F.col("fold").alias("known"), F.col("config_id").alias("known_config"))
        curves = _watched_curves(new, known)
        follows = ((F.element_at("epochs", 1) > F.col("known.e"))
                   & F.col("config_id").eqNullSafe(F.col("known_config")))
        late = F.col("known").isNotNull() & ~F.coalesce(follows, F.lit(False))
        walks = curves.where(~late).withColumn("start", F.col("known"))
        again = curves.where(late).select("run_id")
        if not again.isEmpty():
            log = read_log(spark, f"{out}/epochs", WATCHED_EPOCHS).join(again, "run_id", "left_semi")
            walks = walks.unionByName(_watched_curves(E.winning_epochs(log), known)
                                      .withColumn("start", F.lit(None).cast(STOP_FOLD)))
        fold = stop_fold("val", "train", F.col("patience"), F.col("min_delta"), F.col("guard"),
                         epochs="epochs", start=F.col("start"))
        # best and best_epoch matter only once the run has stopped.
        alert = lambda s: F.when(s["stop"].isNotNull(), F.struct(s["stop"], s["best_epoch"], s["best"]))
        # Runs without settings keep a state, too, but never stop.
        write_batch(walks.join(settings, "config_id", "left").withColumn("fold", fold).select(
            "run_id", "config_id", "fold",
            (~alert(F.col("fold")).eqNullSafe(alert(F.col("known")))).alias("changed")), f"{out}/states", batch_id)
        done = spark.read.schema(STOP_STATES).parquet(batch_path(f"{out}/states", batch_id))
        stopped = F.col("fold.stop").isNotNull()
        write_batch(done.where("changed").select(
            "run_id", F.col("fold.stop").alias("stop_epoch"),
            F.when(stopped, F.col("fold.best_epoch")).alias("best_epoch"),
            F.when(stopped, F.col("fold.best")).alias("best_val_loss")), f"{out}/alerts", batch_id)
    return handle


def run_stop_monitor(spark: SparkSession, source: str, out: str, configs: DataFrame,
                     files_per_trigger: int | None = None) -> None:
    """Raise an alert for each run that its own settings would stop.

    An alert is written when a run's stop first holds, and again only if late
    or resumed rows change it; one with a NULL ``stop_epoch`` takes it back.
    """
    run_available(epoch_log_stream(spark, source, files_per_trigger), _monitor_handler(out, stop_settings(configs)),
                  f"{out}/_checkpoint")
    compact_log(spark, f"{out}/epochs", WATCHED_EPOCHS, lambda log: E.winning_epochs(log).select(*_WATCHED))
    for table, schema in (("states", STOP_STATES), ("alerts", ALERT_SCHEMA)):
        compact_log(spark, f"{out}/{table}", schema, lambda log: latest_rows(log, "run_id"), with_batch=True)


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    """The latest alert per run (each alert was emitted once, when it first held)."""
    log = read_log(spark, f"{out}/alerts", ALERT_SCHEMA, with_batch=True)
    return latest_rows(log, "run_id").where(F.col("stop_epoch").isNotNull()).drop("batch")
