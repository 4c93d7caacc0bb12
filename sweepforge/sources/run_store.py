"""A results table of run records kept current by daily merges.

The table is merge-on-read.  A merge job takes one or more daily batches
(UTC dates of ``finished_at``), reduces each to one record per run, and
writes them as one new delta folder, committed by a marker file that lists
the days it holds.  Reading the table reduces every committed delta to the
winning record per run (latest ``finished_at``, ties to the larger
``test_metric``, NULL smallest) with one ``max_by`` aggregate.

* The reduction ignores exact duplicates, so merging a batch again (a
  replay) changes nothing.
* A stop mid-job leaves a delta without a marker, which readers ignore; the
  restart merges the first uncommitted day onward.
* No merge rewrites earlier data, so a merge costs the size of its batches,
  not of the table.  Once many deltas have gathered, :func:`compact` commits
  one that replaces them, so reading costs the table and what is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import utc_date
from ..operators.runs import current_records
from ..session import list_dir, read_text, write_marker

_MARK = "_committed_"
_REPLACES = "replaces:"
#: Days that one merge job commits together; a stop loses no more than their merging.
DAYS_PER_JOB = 31
#: Deltas that gather before they are folded into one.
COMPACT_AFTER = 30


def _commits(spark: SparkSession, table: str) -> dict:
    """Committed delta folder name -> list of days it holds, without replaced deltas."""
    out, replaced = {}, set()
    for n in list_dir(spark, table):
        if n.startswith(_MARK):
            lines = read_text(spark, f"{table}/{n}").split()
            if lines:
                out[lines[0]] = [x for x in lines[1:] if not x.startswith(_REPLACES)]
                replaced |= {x.removeprefix(_REPLACES) for x in lines[1:] if x.startswith(_REPLACES)}
    return {n: days for n, days in out.items() if n not in replaced}


def committed_days(spark: SparkSession, table: str) -> set:
    return {d for days in _commits(spark, table).values() for d in days}


def batch_days(records: DataFrame) -> list:
    """The UTC dates of ``finished_at`` present in ``records``, ascending.

    One value per day: at most a few hundred per half-year of data.
    """
    return [r["d"] for r in records.select(utc_date("finished_at").alias("d")).distinct()
            .orderBy("d").collect() if r["d"] is not None]


def merge_days(records: DataFrame, table: str, days: list) -> None:
    """Merge several daily batches in one job as one committed delta."""
    spark = records.sparkSession
    if not days:
        return
    day = utc_date("finished_at")
    part = records.where(day.isin(*[F.lit(d) for d in days]))
    cols = records.columns
    batch = (part.withColumn("_day", day).groupBy("_day", "run_id")
             .agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                           F.struct(F.col("finished_at"), F.col("test_metric"),
                                    F.xxhash64(*[F.col(c) for c in cols]))).alias("_r"))
             .select("_r.*"))
    name = f"delta-{days[0].isoformat()}-{len(days)}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("overwrite").parquet(f"{table}/{name}")
    write_marker(spark, f"{table}/{_MARK}{name}",
                 "\n".join([name] + [d.isoformat() for d in days]))


def merge_batch(records: DataFrame, table: str, day) -> None:
    """Merge one day's records into ``table`` (idempotent)."""
    merge_days(records, table, [day])


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    """The winning record per run over every committed delta."""
    deltas = sorted(_commits(spark, table))
    if not deltas:
        return spark.createDataFrame([], schema)
    merged = spark.read.schema(schema).parquet(*[f"{table}/{d}" for d in deltas])
    return current_records(merged)


def merge_late(records: DataFrame, table: str) -> int:
    """Merge records of committed days that arrived after their day was merged.

    Only records that win against the stored one of their run are written.
    Returns their number.
    """
    spark = records.sparkSession
    days = committed_days(spark, table)
    if not days:
        return 0
    known = current_records(records.where(utc_date("finished_at").cast("string").isin(*days)))
    stored = read_current(spark, table, records.schema).select(
        F.col("run_id").alias("_run"), F.struct("finished_at", "test_metric").alias("_stored"))
    newer = F.col("_run").isNull() | (F.struct("finished_at", "test_metric") > F.col("_stored"))
    late = known.join(stored, F.col("run_id") == F.col("_run"), "left").where(newer) \
        .select(*records.columns)
    name = f"delta-late-{uuid.uuid4().hex[:8]}"
    late.write.parquet(f"{table}/{name}")
    n = spark.read.schema(records.schema).parquet(f"{table}/{name}").count()
    if n:
        write_marker(spark, f"{table}/{_MARK}{name}", name)
    return n


def upsert_daily(records: DataFrame, table: str, stop_after: int | None = None,
                 days_per_job: int = DAYS_PER_JOB) -> int:
    """Merge every not yet committed day of ``records`` into ``table``, in date order.

    Records that came late for a committed day are merged first.

    Pending days are merged ``days_per_job`` at a time and committed after each
    job, so a restart resumes at the first uncommitted day.  Returns the number of days merged by this call;
    ``stop_after`` stops after that many days (used to exercise restarts).
    """
    spark = records.sparkSession
    merge_late(records, table)
    done = committed_days(spark, table)
    pending = [d for d in batch_days(records) if d.isoformat() not in done]
    if stop_after is not None:
        pending = pending[:stop_after]
    for i in range(0, len(pending), days_per_job):
        merge_days(records, table, pending[i:i + days_per_job])
    if len(_commits(spark, table)) > COMPACT_AFTER:
        compact(spark, table, records.schema)
    return len(pending)


def compact(spark: SparkSession, table: str, schema) -> None:
    """Replace all committed deltas by one with the current record of each run.

    The replaced folders stay where they are, so running readers are not disturbed.
    """
    old = _commits(spark, table)
    name = f"delta-snapshot-{uuid.uuid4().hex[:8]}"
    read_current(spark, table, schema).write.parquet(f"{table}/{name}")
    write_marker(spark, f"{table}/{_MARK}{name}", "\n".join(
        [name, *sorted({d for days in old.values() for d in days}), *(_REPLACES + n for n in old)]))
