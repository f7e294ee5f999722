"""The corpus pipeline: from raw documents to a weighted training mixture.

Each stage takes the documents that the stage before it kept and returns a table with the
columns of ``documents``; the last one adds how often to use each document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescast.llm import decontamination, language, mixing, secrets, simhash
from salescast.llm.common import read_table
from salescast.session import run_path, store_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents have."""
    return language.keep_known_languages(docs, read_table(spark, data_dir, "documents"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets replaced."""
    return secrets.redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents to use, with rates that bring good, poor and toxic text to their target shares."""
    return mixing.mixed_documents(docs, mixing.labelled_domains(docs, read_table(spark, data_dir, "labels")))


STAGES: list[tuple[str, Stage]] = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret redaction", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, data_dir), run_path(spark, name.replace(" ", "-")))
    return docs
