"""Ingestion and preparation jobs for the two sample tables.

Classification samples are banknote scans (four image features, class 0/1);
regression samples are building surveys (eight features, Heating_Load as the
target, Cooling_Load never a feature).  Preparation de-duplicates, sets
invalid samples aside with a reason, splits 60/20/20 exactly, standardises
with training statistics and writes the prepared table.

Every job takes ``(spark, root)`` where ``root`` is a folder of
``<table>.parquet`` tables, and writes under the session's shared work
folder (``spark.checkpoint.dir``) unless an output folder is given.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import samples as S
from ..operators import split as SP
from ..operators.scaling import fit_scaler
from ..session import path_exists, work_path
from ..sources.tables import (BANKNOTE_DATA, BANKNOTE_FEATURES, BANKNOTE_SCANS,
                              BANKNOTE_TARGET, BUILDING_DATA, BUILDING_FEATURES,
                              BUILDING_SURVEYS, BUILDING_TARGET, read_table)

log = logging.getLogger(__name__)

SEED = 42
CLASSES = [0, 1]
# Surveys before this instant are the fitting rows of standardize_features.
TRAINING_CUTOFF = "2026-05-01 00:00:00+00:00"


OUTPUT_SETTING = "spark.sweepforge.outputDir"


def job_dir(spark: SparkSession, job: str, root: str, unique: bool = True) -> str:
    """Output folder of ``job`` for source folder ``root``.

    Under the folder named by ``spark.sweepforge.outputDir`` it is the same in
    every session, so sweeps, streams and merges go on where an earlier session
    stopped.  Without that setting it lies in the session's work folder.
    """
    tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]
    lasting = spark.conf.get(OUTPUT_SETTING, None)
    if lasting:
        return "/".join([lasting.rstrip("/"), job, tag])
    return work_path(spark, "jobs", job, tag, unique=unique)


# ------------------------------------------------------------------ samples

def banknote_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct classification samples (smallest scan_id kept); nothing dropped."""
    return S.dedupe_samples(read_table(spark, root, "banknote_scans"), "scan_id", BANKNOTE_DATA)


def valid_banknote_samples(spark: SparkSession, root: str) -> DataFrame:
    return S.valid_rows(banknote_samples(spark, root), BANKNOTE_FEATURES, BANKNOTE_TARGET, CLASSES)


def building_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct regression samples over all ten data columns (smallest building_id)."""
    return S.dedupe_samples(read_table(spark, root, "building_surveys"), "building_id",
                            BUILDING_DATA)


def valid_building_samples(spark: SparkSession, root: str) -> DataFrame:
    return S.valid_rows(building_samples(spark, root), BUILDING_FEATURES, BUILDING_TARGET)


# ------------------------------------------------------------------- ingest

def ingest_samples(raw: DataFrame, key: str, features: list[str], target: str,
                   classes: list[int] | None, out_dir: str) -> tuple[DataFrame, dict]:
    """Validate delivered rows, quarantine invalid ones, write the clean table once.

    Redeliveries (equal key) count once.  The clean table is written last, and
    only when no finished one is in ``out_dir/clean``, so an interrupted call is
    made good by the next; the quarantine table and a row-count report are
    written next to it.  Returns the clean table as
    stored and the report.
    """
    spark = raw.sparkSession
    once = S.one_per_key(raw, key)
    checked = S.with_validity(once, features, target, classes).persist()
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    counts = checked.agg(F.count(F.lit(1)).alias("rows"),
                         F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad")).collect()[0]
    report = {"rows_read": raw.count(), "distinct_keys": counts["rows"],
              "quarantined": counts["bad"], "written": counts["rows"] - counts["bad"]}
    if not path_exists(spark, f"{clean_path}/_SUCCESS"):
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            quarantine_path)
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            clean_path)
    else:
        report["written"] = 0
    checked.unpersist()
    spark.createDataFrame([report]).write.mode("overwrite").json(f"{out_dir}/report")
    log.info("ingest %s: %s", out_dir, report)
    return spark.read.parquet(clean_path), report


def read_raw(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read delivered files with a declared schema.

    CSV files are matched by position (header names ignored), so positional
    raw files get the canonical names; Parquet files are matched by name.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", True)
    return reader.format(fmt).load(path)


def ingest_classification_samples(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "ingest_classification", root, unique=False)
    raw = read_raw(spark, f"{root}/banknote_scans.parquet", BANKNOTE_SCANS)
    return ingest_samples(raw, "scan_id", BANKNOTE_FEATURES, BANKNOTE_TARGET, CLASSES, out_dir)[0]


def ingest_regression_samples(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "ingest_regression", root, unique=False)
    raw = read_raw(spark, f"{root}/building_surveys.parquet", BUILDING_SURVEYS)
    return ingest_samples(raw, "building_id", BUILDING_FEATURES, BUILDING_TARGET, None,
                          out_dir)[0]


# ------------------------------------------------------------------ prepare

def build_prepared(table: DataFrame, key: str, data_cols: list[str], features: list[str],
                   target: str, classes: list[int] | None, stratified: bool,
                   dedupe: bool = True, scale: bool = True, seed: int = SEED) -> dict:
    """De-duplicate -> validate -> exact split -> (standardise), without writing.

    Returns a dict with ``prepared`` (key, split, features as DOUBLE, label),
    ``quarantine`` (invalid samples with a reason), ``split`` (the
    checkpointed assignment), ``stats`` (fitted scaler or None) and ``n``.
    The split assignment is checkpointed, so the statistics pass and later
    passes read the same rows without recomputing the de-duplication shuffle.
    """
    samples = S.dedupe_samples(table, key, data_cols) if dedupe else table
    checked = S.with_validity(samples, features, target, classes)
    # One de-duplication shuffle: the count pass and the ranking pass both
    # read this lineage cut.
    valid = checked.where(F.col("reason").isNull()).drop("reason").checkpoint(eager=True)
    if stratified:
        counts = SP.stratum_counts(valid, target)
        split = SP.stratified_split(valid, key, target, seed, counts)
        n = sum(counts.values())
    else:
        n = valid.count()
        split = SP.plain_split(valid, key, seed, n)
    split = split.checkpoint(eager=True)
    projected = split.select(key, "split", *[F.col(f).cast("double") for f in features],
                             F.col(target).cast("double").alias("label"))
    stats = None
    if scale:
        stats = fit_scaler(projected.where(F.col("split") == "train"), features)
        projected = stats.apply(projected)
    return {"prepared": projected, "quarantine": checked.where(F.col("reason").isNotNull()),
            "split": split, "stats": stats, "n": n, "samples": samples}


def prepare_samples(table: DataFrame, key: str, data_cols: list[str], features: list[str],
                    target: str, classes: list[int] | None, stratified: bool, out_dir: str,
                    dedupe: bool = True, scale: bool = True, seed: int = SEED
                    ) -> DataFrame:
    """Prepare samples and write ``quarantine``, ``scaler``, ``prepared`` and ``report``.

    Returns the prepared table as stored under ``out_dir``.
    """
    spark = table.sparkSession
    rows_before = table.count()
    b = build_prepared(table, key, data_cols, features, target, classes, stratified,
                       dedupe, scale, seed)
    b["quarantine"].write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    if b["stats"] is not None:
        b["stats"].to_df(spark).write.mode("overwrite").parquet(f"{out_dir}/scaler")
    b["prepared"].write.mode("overwrite").parquet(f"{out_dir}/prepared")
    sizes = SP.split_sizes(b["split"], target if stratified else None)
    rows_after = b["samples"].count() if dedupe else rows_before
    (sizes.withColumn("rows_before_dedupe", F.lit(rows_before))
     .withColumn("rows_after_dedupe", F.lit(rows_after)).withColumn("samples", F.lit(b["n"]))
     .write.mode("overwrite").json(f"{out_dir}/report"))
    return spark.read.parquet(f"{out_dir}/prepared")


def prepared_classification(spark: SparkSession, root: str, dedupe: bool = True,
                            scale: bool = True) -> dict:
    return build_prepared(read_table(spark, root, "banknote_scans"), "scan_id", BANKNOTE_DATA,
                          BANKNOTE_FEATURES, BANKNOTE_TARGET, CLASSES, True, dedupe, scale)


def prepared_regression(spark: SparkSession, root: str, dedupe: bool = True,
                        scale: bool = True) -> dict:
    return build_prepared(read_table(spark, root, "building_surveys"), "building_id",
                          BUILDING_DATA, BUILDING_FEATURES, BUILDING_TARGET, None, False,
                          dedupe, scale)


def prepare_classification_splits(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "prepare_classification", root)
    return prepare_samples(read_table(spark, root, "banknote_scans"), "scan_id", BANKNOTE_DATA,
                           BANKNOTE_FEATURES, BANKNOTE_TARGET, CLASSES, True, out_dir)


def prepare_regression_splits(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "prepare_regression", root)
    return prepare_samples(read_table(spark, root, "building_surveys"), "building_id",
                           BUILDING_DATA, BUILDING_FEATURES, BUILDING_TARGET, None, False,
                           out_dir)


def prepare_unscaled_splits(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Preprocessing disabled: no de-duplication, no scaling; split and project only."""
    out_dir = out_dir or job_dir(spark, "prepare_unscaled", root)
    return prepare_samples(read_table(spark, root, "banknote_scans"), "scan_id", BANKNOTE_DATA,
                           BANKNOTE_FEATURES, BANKNOTE_TARGET, CLASSES, True, out_dir,
                           dedupe=False, scale=False)


# ------------------------------------------------------------ single steps

def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    return banknote_samples(spark, root).select("scan_id", *BANKNOTE_DATA)


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    a = S.duplicate_audit(read_table(spark, root, "banknote_scans"), BANKNOTE_DATA,
                          "banknote_scans")
    b = S.duplicate_audit(read_table(spark, root, "building_surveys"), BUILDING_DATA,
                          "building_surveys")
    return a.unionByName(b)


def approx_distinct_samples(spark: SparkSession, root: str) -> DataFrame:
    a = S.approx_distinct_samples(read_table(spark, root, "banknote_scans"), BANKNOTE_DATA,
                                  "banknote_scans")
    b = S.approx_distinct_samples(read_table(spark, root, "building_surveys"), BUILDING_DATA,
                                  "building_surveys")
    return a.unionByName(b)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_banknote_samples(spark, root)
    return SP.stratified_split(valid, "scan_id", "class", SEED).select("scan_id", "class", "split")


def plain_split(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_building_samples(spark, root)
    return SP.plain_split(valid, "building_id", SEED).select("building_id", "split")


def fit_scaler_job(spark: SparkSession, root: str) -> DataFrame:
    """Scaler statistics over all valid, de-duplicated regression samples."""
    return fit_scaler(valid_building_samples(spark, root), BUILDING_FEATURES).to_df(spark)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Scale every regression sample with statistics of surveys before the cutoff."""
    samples = valid_building_samples(spark, root)
    train = samples.where(F.col("surveyed_at") < F.to_timestamp(F.lit(TRAINING_CUTOFF)))
    stats = fit_scaler(train, BUILDING_FEATURES)
    return stats.apply(samples).select("building_id", *BUILDING_FEATURES, BUILDING_TARGET)


def split_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the classification split and check disjointness and exact sizes."""
    valid = valid_banknote_samples(spark, root)
    split = SP.stratified_split(valid, "scan_id", "class", SEED)
    copies = (split.groupBy(*BANKNOTE_DATA)
              .agg(F.size(F.collect_set("split")).alias("_k"))
              .agg(F.count(F.when(F.col("_k") > 1, 1)).alias("cross_split_copies")))
    sizes = split.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "val", 1)).alias("val"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
        F.count(F.when(F.col("split").isNull(), 1)).alias("_unassigned"),
        F.count_distinct("scan_id").alias("_keys"))
    n = valid.count()
    s = sizes.collect()[0]
    c = copies.collect()[0]
    # Complete: every valid sample has exactly one split.
    complete = s["samples"] == n and s["_keys"] == n and s["_unassigned"] == 0
    return spark.createDataFrame(
        [(int(s["samples"]), int(s["train"]), int(s["val"]), int(s["test"]),
          int(c["cross_split_copies"]), bool(complete))],
        "samples bigint, train bigint, val bigint, test bigint, cross_split_copies bigint, "
        "complete boolean")


def project_features_target(spark: SparkSession, root: str) -> DataFrame:
    scans = read_table(spark, root, "banknote_scans")
    return S.project_features(scans, "scan_id", "class", ["captured_at"], 4)
