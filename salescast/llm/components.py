"""Connected components of a link table, by repeated star contraction in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (columns ``a`` and ``b``, never null).

    Each pass points every node at the smallest node that it or its neighbours know of
    (large star), then lets the nodes that share such a parent meet it directly (small
    star). Link counts never grow and the passes needed grow with the logarithm of the
    longest chain. No neighbour list is ever gathered in one row: only minima are.
    Returns ``node, root``; repeated links and loops do no harm.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = checkpointed(large.distinct())
        parent = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(parent, "a")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        after = checkpointed(small)
        if not _differ(edges, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        edges = after


def _differ(before: DataFrame, after: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return before.agg(*digest).first() != after.agg(*digest).first()
