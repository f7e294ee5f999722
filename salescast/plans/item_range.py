"""Which items stay in, leave or join the range between months, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.aggregates import MONTH
from salescast.operators.summaries import monthly_summaries
from salescast.plans.preparation import data_key
from salescast.session import output_path
from salescast.sources.tables import Tables

#: Base-two logarithm of the hashes that a month's sketch keeps: exact up to 65,000 items, then
#: within half a percent of both months' items together.
SKETCH_SIZE = 16


def item_sketches(sales: DataFrame, path: str) -> DataFrame:
    """A theta sketch of the ``items`` sold in each month, stored at ``path``."""
    return monthly_summaries(sales, path, {"items": F.theta_sketch_agg("item_id", SKETCH_SIZE)})


def item_range_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many items any two months share, and how many only the earlier or the later one has."""
    months = item_sketches(Tables(spark, data_dir).sales, output_path(spark, "item_summaries", data_key(data_dir)))
    a, b = (months.select(F.col(MONTH).alias(f"month_{x}"), F.col("items").alias(x)) for x in "ab")

    def about(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    # One small row a month, so all pairs of months are few.
    return a.join(F.broadcast(b), F.col("month_a") < F.col("month_b")).select(
        "month_a",
        "month_b",
        about(F.theta_intersection("a", "b")).alias("in_both"),
        about(F.theta_difference("a", "b")).alias("only_a"),
        about(F.theta_difference("b", "a")).alias("only_b"),
    )


ITEM_RANGE_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT date_block_num AS month, item_id FROM sales_train),
n AS (SELECT month, count(*) AS n FROM m GROUP BY month),
s AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS n FROM m a JOIN m b USING (item_id) WHERE a.month < b.month GROUP BY ALL)
SELECT a.month AS month_a, b.month AS month_b, coalesce(s.n, 0) AS in_both, a.n - coalesce(s.n, 0) AS only_a, b.n - coalesce(s.n, 0) AS only_b
FROM n a JOIN n b ON a.month < b.month LEFT JOIN s ON s.month_a = a.month AND s.month_b = b.month
"""
