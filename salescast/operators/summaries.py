"""Small summaries of each month's lines, stored so that only new months are read again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.aggregates import MONTH


def monthly_summaries(lines: DataFrame, path: str, summaries: dict[str, Column]) -> DataFrame:
    """One row for every month of ``lines``, stored at ``path``: its number of lines and its ``summaries``.

    ``summaries`` are aggregates that give binary sketches. Lines are only ever added, so a month
    whose number of lines is as stored is left as it is; to count them, only the month column is read.
    """
    spark = lines.sparkSession
    schema = ", ".join([f"{MONTH} int, n_lines long", *[f"{name} binary" for name in summaries]])
    now = {r[MONTH]: r["count"] for r in lines.where(F.col(MONTH).isNotNull()).groupBy(MONTH).count().collect()}
    try:
        stored = {r[MONTH]: r["n_lines"] for r in spark.read.schema(schema).parquet(path).select(MONTH, "n_lines").collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = {}
    changed = [m for m, n in now.items() if stored.get(m) != n]
    if changed or not stored:
        months = lines.where(F.col(MONTH).isin(changed)).groupBy(MONTH)
        built = months.agg(F.count("*").alias("n_lines"), *[x.alias(name) for name, x in summaries.items()])
        built.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col(MONTH).isin(list(now)))
