"""Corpus jobs of ``(spark, root)``, where ``root`` is a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sweepforge.llm import (decontaminate, extraction, fingerprints, language, manifest, mixing, repeats, secret_scan,
                            simhash, toxicity, urls, whitening)
from sweepforge.session import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_report(_table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return decontaminate.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return fingerprints.fingerprint_report(_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the rest."""
    return repeats.repeats_report(_table(spark, root, "documents"))


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page from text, markup and address."""
    return language.identify_pages(_table(spark, root, "pages"), _table(spark, root, "documents"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.main_text_report(_table(spark, root, "pages"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def judge_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    return urls.judge(_table(spark, root, "pages")).drop("suffix_blocked")


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Leaf and proof of every document in the dataset's Merkle tree, checked against a delivered copy."""
    return manifest.manifest_report(_table(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Leading principal components of every embedding, scaled to unit variance."""
    return whitening.whitening_report(_table(spark, root, "embeddings"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys, plain or encoded."""
    return secret_scan.secrets_report(_table(spark, root, "documents"))
