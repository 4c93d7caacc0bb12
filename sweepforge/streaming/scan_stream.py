"""Structured Streaming count of valid banknote scans per capture day.

Each micro-batch keeps its valid rows, one per scan_id, as (scan_id, day,
class) in a change log; redeliveries of a scan are copies, so counting
distinct scan ids per day over the log is exact however deliveries are
split, repeated or late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.common import utc_date
from ..operators.samples import invalid_reason
from ..sources.tables import BANKNOTE_FEATURES, BANKNOTE_SCANS
from .changelog import compact_log, read_log, run_available, write_batch

SCAN_LOG = T.StructType([T.StructField("scan_id", T.LongType()),
                         T.StructField("day", T.DateType()),
                         T.StructField("class", T.IntegerType())])


def _handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(invalid_reason(BANKNOTE_FEATURES, "class", [0, 1]).isNull())
        rows = ok.select("scan_id", utc_date("captured_at").alias("day"), "class")
        write_batch(rows.dropDuplicates(["scan_id"]), f"{out}/scans", batch_id)
    return handle


def run_scan_stream(spark: SparkSession, source: str, out: str,
                    files_per_trigger: int | None = None) -> None:
    r = spark.readStream.schema(BANKNOTE_SCANS)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    run_available(r.parquet(source), _handler(out), f"{out}/_checkpoint")
    compact_log(spark, f"{out}/scans", SCAN_LOG, lambda log: log.dropDuplicates(["scan_id"]))


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    scans = read_log(spark, f"{out}/scans", SCAN_LOG).dropDuplicates(["scan_id"])
    return (scans.groupBy("day")
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.count(F.when(F.col("class") == 1, 1)).alias("class_1")))
