"""Standardisation: fit mean and population std on training rows, apply anywhere.

The fitted statistics are a handful of numbers (two per feature).  They come
back to the driver from one aggregate pass and are applied as literals, so
the scaled projection constant-folds and stays in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard deviation used for a feature that is constant on the fitting rows.
CONSTANT_STD = 1e-8


@dataclass
class ScalerStats:
    features: list[str]
    mean: dict
    std: dict

    def to_df(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("feature", T.StringType()),
                               T.StructField("mean", T.DoubleType()),
                               T.StructField("std", T.DoubleType())])
        return spark.createDataFrame(
            [(f, float(self.mean[f]), float(self.std[f])) for f in self.features], schema)

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace each feature by ``(x - mean) / std`` as DOUBLE."""
        cols = {f + suffix: (F.col(f).cast("double") - F.lit(self.mean[f])) / F.lit(self.std[f])
                for f in self.features}
        return df.withColumns(cols)


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    """Mean and population std per feature over all rows of ``df``.

    A feature whose values are all equal gets std exactly ``1e-8``.  Fails
    when ``df`` is empty.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    if not row["_n"]:
        raise ValueError("cannot fit scaling statistics on zero training rows")
    mean, std = {}, {}
    for i, f in enumerate(features):
        s = row[f"s{i}"]
        constant = row[f"lo{i}"] == row[f"hi{i}"] or s is None or s == 0.0
        mean[f] = row[f"m{i}"]
        std[f] = CONSTANT_STD if constant else s
    return ScalerStats(list(features), mean, std)


def scaler_table(df: DataFrame, features: list[str]) -> DataFrame:
    """The fitted statistics as a ``(feature, mean, std)`` DataFrame."""
    return fit_scaler(df, features).to_df(df.sparkSession)
