"""Cleaning of daily sales: outlier filter and negative-price repair.

The filter keeps ``item_cnt_day < 1001`` and ``item_price < 300000`` (strict; a NULL in
either column drops the row; negative quantities and prices stay). Negative prices are
then replaced by an exact median of positive prices, either of one fixed donor group or
of the row's own item. Zero prices are neither replaced nor used as donors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.quantiles import exact_median

MAX_DAILY_QUANTITY = 1001.0
MAX_PRICE = 300000.0
# The fixed donor group of the default cleaning: month 4, shop 32, item 2973.
DONOR_GROUP = {"date_block_num": 4, "shop_id": 32, "item_id": 2973}

SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def outlier_filter(max_quantity: float = MAX_DAILY_QUANTITY, max_price: float = MAX_PRICE) -> Column:
    return (F.col("item_cnt_day") < F.lit(max_quantity)) & (F.col("item_price") < F.lit(max_price))


def drop_outliers(
    sales: DataFrame, max_quantity: float = MAX_DAILY_QUANTITY, max_price: float = MAX_PRICE
) -> DataFrame:
    """Keep rows strictly under both bounds; rows with a NULL in either column go."""
    return sales.where(outlier_filter(max_quantity, max_price))


def replace_where(df: DataFrame, column: str, predicate: Column, value: Column) -> DataFrame:
    """Overwrite ``column`` with ``value`` on rows matching ``predicate``."""
    return df.withColumn(column, F.when(predicate, value).otherwise(F.col(column)))


def donor_median(sales: DataFrame, donor: dict[str, object]) -> DataFrame:
    """One-row frame with the exact median positive price of the donor group (NULL if empty)."""
    cond = F.col("item_price") > 0
    for k, v in donor.items():
        cond = cond & (F.col(k) == F.lit(v))
    med = exact_median(sales.where(cond).select("item_price"), "item_price", buckets=1)
    # A global aggregate always yields one row, NULL when the group is empty.
    return med.agg(F.max("median").alias("median"))


def impute_fixed_donor(sales: DataFrame, donor: dict[str, object] = DONOR_GROUP) -> DataFrame:
    """Replace every negative price by the median positive price of one fixed group.

    The median is a one-value scalar subquery; the big table is never shuffled.
    """
    median = donor_median(sales, donor).select("median").scalar()
    return replace_where(sales, "item_price", F.col("item_price") < 0, median)


def item_price_medians(sales: DataFrame, by: Sequence[str] = ("item_id",)) -> DataFrame:
    """Exact median positive price and count of positive prices per group."""
    positive = sales.where(F.col("item_price") > 0).select(*by, "item_price")
    med = exact_median(positive, "item_price", by=by, name="median_price")
    return med.select(*by, "median_price", F.col("n").alias("n_prices"))


def impute_by_group(sales: DataFrame, by: Sequence[str] = ("item_id",)) -> DataFrame:
    """Replace each negative price by the median positive price of its own group.

    Only the (rare) negative-price rows take part in the join; all other rows pass
    through a narrow filter, so the large side is never shuffled for the repair.
    """
    by = list(by)
    cols = sales.columns
    medians = item_price_medians(sales, by).select(*by, "median_price")
    negative = sales.where(F.col("item_price") < 0)
    fixed = negative.join(medians, by, "left").select(
        *[F.col("median_price").alias(c) if c == "item_price" else F.col(c) for c in cols]
    )
    rest = sales.where(~(F.col("item_price") < 0) | F.col("item_price").isNull())
    return rest.unionByName(fixed)


def clean_sales(sales: DataFrame, donor: dict[str, object] = DONOR_GROUP) -> DataFrame:
    """Outlier filter, then negative prices from the fixed donor group's median."""
    return impute_fixed_donor(drop_outliers(sales), donor)


def clean_sales_by_item(sales: DataFrame) -> DataFrame:
    """Outlier filter, then negative prices from each item's own median positive price."""
    return impute_by_group(drop_outliers(sales), ["item_id"])


# Reference SQL (DuckDB, over views named after the input tables) for the cleaning.
CLEAN_SALES_SQL = """
WITH s AS (
  SELECT date, date_block_num, shop_id, item_id,
         CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS item_price,
         CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END AS item_cnt_day
  FROM sales_train),
k AS (SELECT * FROM s WHERE item_cnt_day < 1001 AND item_price < 300000),
d AS (SELECT median(item_price) AS m FROM k
      WHERE date_block_num = 4 AND shop_id = 32 AND item_id = 2973 AND item_price > 0)
SELECT date, date_block_num, shop_id, item_id,
       CASE WHEN item_price < 0 THEN (SELECT m FROM d) ELSE item_price END AS item_price,
       item_cnt_day
FROM k
"""

IMPUTE_PRICE_BY_ITEM_SQL = """
WITH s AS (
  SELECT date, date_block_num, shop_id, item_id,
         CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS item_price,
         CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END AS item_cnt_day
  FROM sales_train),
k AS (SELECT * FROM s WHERE item_cnt_day < 1001 AND item_price < 300000),
m AS (SELECT item_id, median(item_price) AS m FROM k WHERE item_price > 0 GROUP BY item_id)
SELECT k.date, k.date_block_num, k.shop_id, k.item_id,
       CASE WHEN k.item_price < 0 THEN m.m ELSE k.item_price END AS item_price,
       k.item_cnt_day
FROM k LEFT JOIN m ON k.item_id = m.item_id
"""

ITEM_MEDIAN_PRICE_SQL = """
WITH s AS (
  SELECT item_id,
         CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS item_price,
         CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END AS item_cnt_day
  FROM sales_train)
SELECT item_id, median(item_price) AS median_price, count(*) AS n_prices
FROM s WHERE item_cnt_day < 1001 AND item_price < 300000 AND item_price > 0
GROUP BY item_id
"""
