"""Restart-safe micro-batch sinks: one partition per batch, reduced on read.

Every stream here writes each micro-batch with ``foreachBatch`` into its own
partition ``batch=<id>`` of a change-log table, overwriting that partition.
Spark's checkpoint replays an interrupted batch with the same id and the
same rows, so a replay rewrites the same files: nothing is lost or counted
twice.  Readers reduce the log (winning row per key, latest alert, ...).
Because no batch rewrites older ones, a micro-batch costs the size of the
batch, not of the table.

Once many batches have gathered, :func:`compact_log` writes their reduction
as ``snapshot=<last batch>``. Readers take the newest complete snapshot and the batches
after it, so reading costs the table and what is new, not its history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import list_dir, path_exists

#: Batches that gather before they are folded into a snapshot.
COMPACT_AFTER = 50


def batch_path(table: str, batch_id: int) -> str:
    """Folder of micro-batch ``batch_id`` of ``table``."""
    return f"{table}/batch={batch_id:010d}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or rewrite) micro-batch ``batch_id`` of ``table``."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def _log_parts(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """Number of the newest complete snapshot (-1: none), and the names of the batches after it."""
    names = list_dir(spark, table)
    snapshots = [n for n in names if n.startswith("snapshot=") and path_exists(spark, f"{table}/{n}/_SUCCESS")]
    last = max((int(n.partition("=")[2]) for n in snapshots), default=-1)
    return last, [n for n in names if n.startswith("batch=") and int(n.partition("=")[2]) > last]


def read_log(spark: SparkSession, table: str, schema: T.StructType,
             with_batch: bool = False) -> DataFrame:
    """The rows of ``table`` (optionally with their ``batch`` number): its snapshot and later batches."""
    last, batches = _log_parts(spark, table)
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())] * with_batch)
    log = spark.createDataFrame([], full)
    if last >= 0:
        log = spark.read.schema(full).parquet(f"{table}/snapshot={last:010d}")
    if batches:
        reader = spark.read.schema(schema)
        if with_batch:
            reader = reader.option("basePath", table)
        log = log.unionByName(reader.parquet(*[f"{table}/{n}" for n in batches]))
    return log


def latest_rows(log: DataFrame, key: str) -> DataFrame:
    """The row of each key that the last batch wrote, with its ``batch`` number."""
    return log.groupBy(key).agg(F.max_by(F.struct(*log.columns), "batch").alias("_r")).select("_r.*")


def compact_log(spark: SparkSession, table: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame],
                with_batch: bool = False, after: int | None = None) -> None:
    """Write a snapshot once more than ``after`` batches have gathered.

    To be called between runs of the stream, when no batch can be replayed.
    ``reduce`` is the reduction that readers apply; applied to its own result
    and later batches it must give the same as applied to all.
    """
    _last, batches = _log_parts(spark, table)
    if len(batches) > (COMPACT_AFTER if after is None else after):
        number = max(int(n.partition("=")[2]) for n in batches)
        reduce(read_log(spark, table, schema, with_batch)).write.mode("overwrite").parquet(
            f"{table}/snapshot={number:010d}")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None,
                  timeout: float | None = None, output_mode: str = "append") -> None:
    """Process everything currently available, then stop (restartable)."""
    w = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
