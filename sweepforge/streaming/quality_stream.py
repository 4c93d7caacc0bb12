"""Structured Streaming quality of a saved classifier on incoming labelled scans, per capture day.

The model and its scaler are fixed when the stream first starts and kept beside its
checkpoint, so a restart goes on with the same ones. Each scan is scored in the stream and
counted once: the ids seen are state, partitioned by id. Late scans count toward their day;
nothing is dropped. Every micro-batch writes only the days it changed, with their new totals.

The id state grows with the number of scans. For long streams let it live on disk
(``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.common import utc_date
from ..operators.metrics import bce_term, correct
from ..operators.samples import valid_rows
from ..operators.scaling import ScalerStats
from ..operators.scoring import Network, score
from ..session import path_exists, read_text, rename, write_bytes
from ..sources.tables import BANKNOTE_FEATURES, BANKNOTE_SCANS
from .changelog import compact_log, latest_rows, read_log, run_available, write_batch

DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("scans", T.LongType()),
                     T.StructField("hits", T.LongType()), T.StructField("loss", T.DoubleType())])


@dataclass
class Monitor:
    """A classifier and the statistics that standardise its features."""

    network: Network
    stats: ScalerStats

    def to_json(self) -> str:
        return json.dumps({"weights": [w.tolist() for w in self.network.weights],
                           "activations": self.network.activations,
                           "scaler": asdict(self.stats)})

    @staticmethod
    def from_json(text: str) -> Monitor:
        v = json.loads(text)
        return Monitor(Network([np.array(w) for w in v["weights"]], v["activations"]),
                       ScalerStats(**v["scaler"]))


def fixed_monitor(spark: SparkSession, out: str, make: Callable[[], Monitor]) -> Monitor:
    """The monitor kept in ``out``; the first start makes and keeps it."""
    path = f"{out}/monitor.json"
    if not path_exists(spark, path):
        write_bytes(spark, f"{out}/_monitor", make().to_json().encode())
        rename(spark, f"{out}/_monitor", path)
    return Monitor.from_json(read_text(spark, path))


def scored_days(scans: DataFrame, monitor: Monitor) -> DataFrame:
    """Scans, right answers and summed loss per capture day; works on streams and tables."""
    valid = valid_rows(scans, BANKNOTE_FEATURES, "class", [0, 1]).dropDuplicates(["scan_id"])
    ready = monitor.stats.apply(valid).select(
        *BANKNOTE_FEATURES, utc_date("captured_at").alias("day"), F.col("class").cast("double").alias("label"))
    scored = score(ready, BANKNOTE_FEATURES, monitor.network, ["day", "label"])
    return scored.groupBy("day").agg(F.count("*").alias("scans"), F.sum(correct("label", "score")).cast("long").alias("hits"),
                                     F.sum(bce_term("label", "score")).alias("loss"))


def run_quality_stream(spark: SparkSession, source: str, out: str, monitor: Monitor,
                       files_per_trigger: int | None = None) -> None:
    """Process all scans that have arrived; a later call goes on from there."""
    reader = spark.readStream.schema(BANKNOTE_SCANS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    run_available(scored_days(reader.parquet(source), monitor),
                  lambda batch, number: write_batch(batch, f"{out}/days", number),
                  f"{out}/_checkpoint", output_mode="update")
    compact_log(spark, f"{out}/days", DAYS, lambda log: latest_rows(log, "day"), with_batch=True)


def daily_quality(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals of each day as ``day, scans, accuracy, bce``."""
    last = latest_rows(read_log(spark, f"{out}/days", DAYS, with_batch=True), "day")
    return last.select("day", "scans", (F.col("hits") / F.col("scans")).alias("accuracy"),
                       (F.col("loss") / F.col("scans")).alias("bce"))
