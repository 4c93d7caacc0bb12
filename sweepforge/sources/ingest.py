"""Raw dataset files: assemble delivered feature and target files, import run results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.runs import current_records
from ..session import path_exists
from .tables import RUN_RECORDS


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header and declared types; an empty field is NULL, the text NaN is NaN."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path))


def assemble_dataset(features: DataFrame, targets: DataFrame, key: str, schema: T.StructType,
                     path: str) -> DataFrame:
    """Attach targets to features by ``key`` and keep the result as a headed CSV dataset in ``path``.

    Delivered files number their columns (X1, X2, ...); ``schema`` gives the
    canonical names and types: the key, then features, then targets. Lines with
    equal keys are copies and count once. A key found in one file only keeps
    its row, with NULLs. A complete dataset in ``path`` is kept as it is; one
    that a stopped job left half-written has no success mark and is replaced.
    """
    spark = features.sparkSession
    columns = [c for table in (features, targets) for c in table.columns if c != key]
    if len(columns) != len(schema) - 1:
        raise ValueError(f"{len(schema) - 1} names for {len(columns)} columns")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        joined = features.dropDuplicates([key]).join(targets.dropDuplicates([key]), key, "full")
        named = joined.select(key, *columns).toDF(*schema.names)
        named.write.mode("overwrite").option("header", True).csv(path)
    return read_headed_csv(spark, path, schema)


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Run records from files that each hold one JSON array, indented or not.

    Types are declared, timestamps are text in UTC, and the bare tokens NaN,
    Infinity and -Infinity are numbers. Anything else fails the read.
    """
    return (spark.read.schema(RUN_RECORDS).option("multiLine", True).option("allowNonNumericNumbers", True)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("timeZone", "UTC")
            .option("mode", "FAILFAST").json(path))


def import_result_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the current record of each run in the result files under ``path`` to the table ``out``.

    It does not matter how records are spread over the files.
    """
    current_records(read_result_files(spark, path)).write.mode("overwrite").parquet(out)
    return spark.read.schema(RUN_RECORDS).parquet(out)
