"""Prepare ``documents`` for training: five stages, each written as Parquet and read by the next.

``run(spark, root)`` keeps documents in a known language, one of each group of
near duplicates, cuts passages that repeat, drops documents with benchmark
passages, and mixes the sources to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepforge.llm import decontaminate, language, mixing, repeats, simhash
from sweepforge.llm.store import saved
from sweepforge.session import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in one of the corpus languages."""
    return language.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one has, and with their new length."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
