"""Contiguous, unshuffled blocks of a total order: cross-validation folds and pieces shared by several fits.

Rows are never sorted as a whole. The keys at the few positions where blocks begin are found by
distributed selection: counts by the first column tell which of its values holds a position, then
only the rows with that value are counted by the next column, and so on. A row's block then
follows from comparing its key with those keys, in a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keys_at(df: DataFrame, order_by: Sequence[str], positions: Sequence[int]) -> list[tuple]:
    """Keys of the rows at the 0-based ``positions``, which lie inside the table, in order.

    ``order_by`` is a total order without nulls. A column's values among rows that agree in the
    columns before it are ranked in one task, as counts, so the first columns should be coarse.
    """
    if not positions:
        return []
    begin, prefix = F.col("_end") - F.col("_n"), []
    ask = [F.struct(F.lit(p).cast("long").alias("position"), F.lit(p).cast("long").alias("at")) for p in sorted(set(positions))]
    asked = None
    for column in order_by:
        rows = df if asked is None else df.join(F.broadcast(asked.select(*prefix)), prefix, "left_semi")
        counts = rows.groupBy(*prefix, column).agg(F.count("*").alias("_n"))
        counts = counts.withColumn("_end", F.sum("_n").over(Window.partitionBy(*prefix).orderBy(column)))
        counts = counts.withColumn("_asked", F.array(*ask)) if asked is None else counts.join(F.broadcast(asked), prefix)
        here = F.filter("_asked", lambda a: (a["at"] >= begin) & (a["at"] < F.col("_end")))
        prefix = [*prefix, column]
        asked = counts.select(*prefix, F.transform(here, lambda a: F.struct(a["position"], (a["at"] - begin).alias("at"))).alias("_asked"))
        asked = asked.where(F.size("_asked") > 0)
    found = asked.select(F.explode("_asked.position").alias("_position"), *order_by).orderBy("_position")
    return [tuple(r)[1:] for r in found.collect()]


def block_of(df: DataFrame, order_by: Sequence[str], begins: Sequence[tuple]) -> Column:
    """Number of the block that a row of ``df`` is in: how many of the keys in ``begins`` aren't after its own."""
    key = F.struct(*order_by)
    block = F.lit(0)
    for begin in begins:
        limit = F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order_by, begin, strict=True)])
        block = block + (key >= limit).cast("int")
    return block


def fold_starts(n: int, k: int) -> list[int]:
    """Positions at which ``k`` folds of ``n`` rows begin; the first n mod k folds hold one row more."""
    return [i * (n // k) + min(i, n % k) for i in range(k)]


def assign_folds(df: DataFrame, order_by: Sequence[str], k: int = 5, out: str = "fold") -> DataFrame:
    """Add ``out`` (0..k-1): contiguous blocks of the total order, sizes differing by at most one."""
    n = df.count()
    begins = keys_at(df, order_by, [p for p in fold_starts(n, k)[1:] if p < n])
    return df.withColumn(out, block_of(df, order_by, begins))


# Reference SQL (DuckDB) that numbers rows in one window; fine for a test, not for scale.
def fold_sql(source_sql: str, order_by: Sequence[str], k: int = 5) -> str:
    order = ", ".join(order_by)
    return f"""
WITH t AS ({source_sql}),
p AS (SELECT *, row_number() OVER (ORDER BY {order}) - 1 AS pos, count(*) OVER () AS n FROM t),
q AS (SELECT *, n // {k} AS q, n % {k} AS r FROM p)
SELECT {order}, CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1)
                          ELSE r + (pos - r * (q + 1)) // q END AS INT) AS fold
FROM q
"""
