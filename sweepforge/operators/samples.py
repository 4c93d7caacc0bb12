"""Sample-table operators: de-duplication, validity, quarantine, projection.

A *sample* is the tuple of a table's data columns (features and targets).
Ids and timestamps are not data: two rows with equal data are one sample,
represented by the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import col_, is_missing


def dedupe_samples(df: DataFrame, key: str, data_cols: list[str]) -> DataFrame:
    """One row per distinct sample over ``data_cols``, keeping the smallest ``key``.

    Grouping treats NULLs as equal and normalises NaN and -0.0, so copies
    that differ only in those encodings collapse.  The other columns come
    from the row with the smallest key.  The aggregate is hash-partitioned on
    the data columns and combines map-side, so a sample repeated in a third
    of the table costs one partial row per map task.
    """
    others = [c for c in df.columns if c not in data_cols and c != key]
    keep = F.min(F.struct(F.col(key), *[F.col(c) for c in others])).alias("_k")
    out = df.groupBy(*data_cols).agg(keep)
    return out.select(F.col(f"_k.{key}").alias(key), *data_cols,
                      *[F.col(f"_k.{c}").alias(c) for c in others]).select(*df.columns)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Drop redeliveries: rows equal in ``key`` are copies, keep one."""
    return df.dropDuplicates([key])


def invalid_reason(features: list[str], target: str | None = None,
                   classes: list[int] | None = None) -> Column:
    """A short reason why a sample is unusable, or NULL when it is valid.

    Missing means NULL or NaN.  With ``classes`` the target must be one of
    them.
    """
    r = None
    for c in features:
        cond = is_missing(c)
        r = F.when(cond, F.lit(f"missing {c}")) if r is None else r.when(cond, F.lit(f"missing {c}"))
    if target is not None:
        t = F.col(target)
        miss = t.isNull() | (F.isnan(t.cast("double")))
        r = r.when(miss, F.lit(f"missing {target}"))
        if classes is not None:
            r = r.when(~t.isin(*classes), F.lit(f"{target} not in {classes}"))
    return r


def with_validity(df: DataFrame, features: list[str], target: str | None = None,
                  classes: list[int] | None = None) -> DataFrame:
    return df.withColumn("reason", invalid_reason(features, target, classes))


def valid_rows(df: DataFrame, features: list[str], target: str | None = None,
               classes: list[int] | None = None) -> DataFrame:
    """Rows without a missing feature or target (and with a listed class)."""
    return (with_validity(df, features, target, classes)
            .where(F.col("reason").isNull()).drop("reason"))


def project_features(df: DataFrame, key: str, target: str, exclude: list[str],
                     input_dimension: int) -> DataFrame:
    """``(key, features ARRAY<DOUBLE>, label DOUBLE)`` in column order.

    Features are every column except the key, the target and ``exclude``.
    Fails when their number differs from ``input_dimension``.
    """
    feats = [c for c in df.columns if c not in set(exclude) | {key, target}]
    if len(feats) != input_dimension:
        raise ValueError(
            f"feature count {len(feats)} does not match input_dimension {input_dimension}: {feats}")
    return df.select(F.col(key), F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
                     F.col(target).cast("double").alias("label"))


def duplicate_audit(df: DataFrame, data_cols: list[str], table_name: str) -> DataFrame:
    """Rows before and after exact de-duplication over ``data_cols``."""
    distinct = df.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_c"))
    return distinct.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_c").cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select("table_name", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
             "rows_after", (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).alias("removed"),
             F.lit(len(data_cols)).cast("int").alias("data_columns"))


def sample_hash(data_cols: list[str]) -> Column:
    """64-bit hash of a sample with NaN and -0.0 normalised, NULL-aware."""
    norm = []
    for c in data_cols:
        x = col_(c)
        norm.append(F.when(F.isnan(x.cast("double")), F.lit(float("nan")))
                    .when(x.cast("double") == 0, F.lit(0.0)).otherwise(x.cast("double")))
    return F.xxhash64(*norm)


def approx_distinct_samples(df: DataFrame, data_cols: list[str], table_name: str,
                            rsd: float = 0.02) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct samples."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.count(F.lit(1)).alias("rows"),
                  F.approx_count_distinct(sample_hash(data_cols), rsd).cast("double")
                  .alias("approx_distinct"))
