"""Monthly totals, the item-by-month table and stale items.

All aggregations here are sums, so Spark combines them map-side before the shuffle; a hot
shop or item only sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "date_block_num"
KEY = [MONTH, "shop_id", "item_id"]
HISTORY_MONTHS = list(range(34))
STALE_SINCE = 21


def monthly_totals(sales: DataFrame, keys: Sequence[str] = tuple(KEY)) -> DataFrame:
    """Sum item_cnt_day per key as item_cnt_month; an all-NULL group sums to 0."""
    return sales.groupBy(*keys).agg(
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("item_cnt_month")
    )


def pivot_periods(
    sales: DataFrame, key: str = "item_id", periods: Sequence[int] = HISTORY_MONTHS
) -> DataFrame:
    """One row per key, one zero-filled column per period (named '0', '1', ...).

    Sums are formed by a conditional aggregate per period in one pass, which is what a
    pivot with listed values compiles to; naming the periods up front avoids the extra
    job that discovers them.
    """
    cols = [
        F.coalesce(
            F.sum(F.when(F.col(MONTH) == F.lit(p), F.col("item_cnt_day"))), F.lit(0.0)
        ).alias(str(p))
        for p in periods
    ]
    return sales.groupBy(key).agg(*cols)


def item_recent_totals(sales: DataFrame, since: int = STALE_SINCE) -> DataFrame:
    """item_id and the net quantity of its lines from month ``since`` on (0 if none)."""
    recent = F.when(F.col(MONTH) >= F.lit(since), F.col("item_cnt_day"))
    return sales.groupBy("item_id").agg(F.coalesce(F.sum(recent), F.lit(0.0)).alias("recent_units"))


def stale_items(sales: DataFrame, since: int = STALE_SINCE) -> DataFrame:
    """Items seen in sales whose net quantity from month ``since`` on is exactly 0."""
    return item_recent_totals(sales, since).where(F.col("recent_units") == 0).select("item_id")


def stale_in_requests(requests: DataFrame, stale: DataFrame) -> DataFrame:
    """One row: distinct requested items, and how many of them are stale."""
    req_items = requests.select("item_id").distinct()
    flagged = req_items.join(stale.withColumn("_stale", F.lit(1)), "item_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("requested_items"),
        F.count("_stale").alias("stale_requested_items"),
    )


_SALES_NAN = """SELECT date, date_block_num, shop_id, item_id,
         CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS item_price,
         CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END AS item_cnt_day
  FROM sales_train"""

# Reference SQL (DuckDB, over views named after the input tables).
MONTHLY_TOTALS_SQL = f"""
WITH s AS ({_SALES_NAN})
SELECT date_block_num, shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS item_cnt_month
FROM s GROUP BY ALL
"""

STALE_ITEMS_SQL = f"""
WITH s AS ({_SALES_NAN})
SELECT item_id FROM s GROUP BY item_id
HAVING coalesce(sum(CASE WHEN date_block_num >= 21 THEN item_cnt_day END), 0) = 0
"""

STALE_REQUESTED_ITEMS_SQL = f"""
WITH s AS ({_SALES_NAN}),
st AS (SELECT item_id FROM s GROUP BY item_id
       HAVING coalesce(sum(CASE WHEN date_block_num >= 21 THEN item_cnt_day END), 0) = 0),
r AS (SELECT DISTINCT item_id FROM forecast_requests)
SELECT count(*) AS requested_items,
       count(*) FILTER (WHERE item_id IN (SELECT item_id FROM st)) AS stale_requested_items
FROM r
"""

ITEM_MONTH_PIVOT_SQL = (
    f"WITH s AS ({_SALES_NAN})\nSELECT item_id, "
    + ", ".join(
        f'coalesce(sum(CASE WHEN date_block_num = {p} THEN item_cnt_day END), 0) AS "{p}"'
        for p in HISTORY_MONTHS
    )
    + "\nFROM s GROUP BY item_id"
)
