"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.session import workspace_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder, so later steps never recompute it."""
    workspace_dir(df.sparkSession)
    return df.checkpoint()


def crc_fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's text modulo ``folds`` (null keys: 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def row_key(docs: DataFrame) -> list[Column]:
    """96 bits in two columns that tell rows apart by ``doc_id`` and ``text``; never null."""
    return [F.xxhash64(docs["doc_id"], docs["text"]), F.hash(docs["text"], docs["doc_id"])]
