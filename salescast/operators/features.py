"""Model features: monthly totals with shop and item codes, for history and requests.

Aggregation happens before the joins, so each dimension lookup meets one row per
(month, shop, item) instead of one per daily line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.aggregates import KEY, monthly_totals
from salescast.operators.joins import sized_broadcast

FEATURES = ["shop_city_code", "shop_type_code", "type_code", "subtype_code"]
LABEL = "item_cnt_month"
VALID_MONTH = 33
FORECAST_MONTH = 34
# Shop and item code tables are broadcast when they have at most this many rows.
DIMENSION_BROADCAST_ROWS = 2_000_000


def _shop_codes(encoded_shops: DataFrame) -> DataFrame:
    return sized_broadcast(
        encoded_shops.select("shop_id", "shop_city_code", "shop_type_code"), DIMENSION_BROADCAST_ROWS
    )


def _item_codes(encoded_items: DataFrame) -> DataFrame:
    return sized_broadcast(
        encoded_items.select("item_id", "type_code", "subtype_code"), DIMENSION_BROADCAST_ROWS
    )


def training_features(
    clean_sales: DataFrame, encoded_shops: DataFrame, encoded_items: DataFrame
) -> DataFrame:
    """One row per observed (month, shop, item): the monthly label and four codes."""
    totals = monthly_totals(clean_sales)
    joined = totals.join(_shop_codes(encoded_shops), "shop_id", "left").join(
        _item_codes(encoded_items), "item_id", "left"
    )
    return joined.select(*KEY, LABEL, *FEATURES)


def request_features(
    requests: DataFrame, encoded_shops: DataFrame, encoded_items: DataFrame
) -> DataFrame:
    """Every request with the same four codes as the training rows (NULL when unknown)."""
    joined = requests.select("ID", "shop_id", "item_id").join(
        _shop_codes(encoded_shops), "shop_id", "left"
    ).join(_item_codes(encoded_items), "item_id", "left")
    return joined.select("ID", "shop_id", "item_id", *FEATURES)


def complete_rows(df: DataFrame, features: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """Rows with every feature present."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def to_sequence(df: DataFrame, features: Sequence[str] = tuple(FEATURES), out: str = "sequence") -> DataFrame:
    """The features as one array of doubles: a sequence of single-value steps."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))


def split_by_period(
    df: DataFrame, valid: int = VALID_MONTH, target: int = FORECAST_MONTH, month: str = "date_block_num"
) -> DataFrame:
    """Label rows 'train' (< valid), 'valid' (== valid) or 'forecast' (== target); drop later months."""
    m = F.col(month)
    return df.where(m <= F.lit(target)).withColumn(
        "split",
        F.when(m < F.lit(valid), F.lit("train"))
        .when(m == F.lit(valid), F.lit("valid"))
        .when(m == F.lit(target), F.lit("forecast")),
    ).where(F.col("split").isNotNull())


def attach_codes_sql(clean_sales_sql: str, shops_sql: str, items_sql: str) -> str:
    """Reference SQL (DuckDB) for the training features from the three building blocks."""
    return f"""
WITH c AS ({clean_sales_sql}),
sh AS ({shops_sql}),
it AS ({items_sql}),
t AS (SELECT date_block_num, shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS item_cnt_month
      FROM c GROUP BY ALL)
SELECT t.date_block_num, t.shop_id, t.item_id, t.item_cnt_month,
       sh.shop_city_code, sh.shop_type_code, it.type_code, it.subtype_code
FROM t LEFT JOIN sh ON t.shop_id = sh.shop_id LEFT JOIN it ON t.item_id = it.item_id
"""


def request_codes_sql(shops_sql: str, items_sql: str) -> str:
    """Reference SQL (DuckDB) for the request features."""
    return f"""
WITH sh AS ({shops_sql}), it AS ({items_sql})
SELECT r.ID, r.shop_id, r.item_id, sh.shop_city_code, sh.shop_type_code, it.type_code, it.subtype_code
FROM forecast_requests r LEFT JOIN sh ON r.shop_id = sh.shop_id LEFT JOIN it ON r.item_id = it.item_id
"""
