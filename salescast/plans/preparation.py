"""Data preparation jobs: cleaning, encodings and model features from one data folder.

Each public job takes ``(spark, data_dir)`` - a session and the folder holding the input
tables - and returns a DataFrame. Jobs whose output feeds later stages also store it as
Parquet under the session's workspace folder and return the stored table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.text import ALL_CATEGORY_REPAIRS
from salescast.operators import cleaning, encoding, features
from salescast.operators.aggregates import KEY
from salescast.session import output_path, run_path, store_table
from salescast.sources.tables import Tables


def data_key(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep outputs of folders apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def forecast_path(spark: SparkSession, data_dir: str, model: str) -> str:
    return output_path(spark, "forecasts", data_key(data_dir), model)


@dataclass
class Prepared:
    """The shared inputs of every model job."""

    tables: Tables
    clean_sales: DataFrame
    shops: DataFrame
    items: DataFrame
    training: DataFrame  # stored training_features (all rows)
    requests: DataFrame  # request_features (all requests)

    @property
    def fitting_rows(self) -> DataFrame:
        return features.complete_rows(self.training)


def prepare(spark: SparkSession, data_dir: str, store: bool = True) -> Prepared:
    """Clean sales, encode shops and items, build and store the training table."""
    t = Tables(spark, data_dir)
    clean = cleaning.clean_sales(t.stored_sales)
    shops = encoding.encode_shops(t.shops)
    items = encoding.encode_items(t.items, t.categories)
    training = features.training_features(clean, shops, items)
    if store:
        training = store_table(training, run_path(spark, "training_features"))
    reqs = features.request_features(t.requests, shops, items)
    return Prepared(t, clean, shops, items, training, reqs)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier-filtered daily sales with negative prices repaired from the fixed donor group.

    The cleaned rows are stored as a table for the later stages.
    """
    clean = cleaning.clean_sales(Tables(spark, data_dir).stored_sales)
    return store_table(clean, run_path(spark, "clean_sales"))


def impute_price_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning variant: negative prices take the median positive price of their own item."""
    return cleaning.clean_sales_by_item(Tables(spark, data_dir).stored_sales).select(*cleaning.SALES_COLUMNS)


def item_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median positive price per item after the outlier filter (the repair's donors)."""
    kept = cleaning.drop_outliers(Tables(spark, data_dir).stored_sales)
    return cleaning.item_price_medians(kept).select(
        "item_id", "median_price", F.col("n_prices").cast("long")
    )


def encode_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and mall type of each shop from its cleaned name, with their sorted codes."""
    return encoding.encode_shops(Tables(spark, data_dir).shops)


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item type and subtype from category names (effective repair) with sorted codes."""
    t = Tables(spark, data_dir)
    return encoding.encode_items(t.items, t.categories)


def encode_items_all_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`encode_items` with all intended category-name repairs applied."""
    t = Tables(spark, data_dir)
    return encoding.encode_items(t.items, t.categories, ALL_CATEGORY_REPAIRS)


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and subtype per category under the effective and the full repair rules."""
    return encoding.category_hierarchy_both(Tables(spark, data_dir).categories)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of cleaned sales with the four shop and item codes (stored)."""
    return prepare(spark, data_dir).training


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast request with the four codes the training rows use."""
    t = Tables(spark, data_dir)
    return features.request_features(
        t.requests, encoding.encode_shops(t.shops), encoding.encode_items(t.items, t.categories)
    )


def lstm_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their four codes as a four-step sequence of single values."""
    rows = features.complete_rows(prepare(spark, data_dir).training)
    return features.to_sequence(rows).select(*KEY, features.LABEL, "sequence")


def _joined_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    p = prepare(spark, data_dir, store=False)
    return p.training, p.shops, p.items


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned monthly units and (shop, item) row counts per month and item type."""
    training, _, items = _joined_totals(spark, data_dir)
    types = items.select("item_id", "type")
    joined = training.join(types, "item_id", "left")
    return joined.groupBy("date_block_num", "type").agg(
        F.sum("item_cnt_month").alias("units"), F.count(F.lit(1)).alias("n_pairs")
    )


def city_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned monthly units and distinct shop counts per month and shop city."""
    training, shops, _ = _joined_totals(spark, data_dir)
    joined = training.join(shops.select("shop_id", "shop_city"), "shop_id", "left")
    return joined.groupBy("date_block_num", "shop_city").agg(
        F.sum("item_cnt_month").alias("units"), F.count_distinct("shop_id").alias("n_shops")
    )


# Reference SQL (DuckDB) for the preparation jobs, built from the operators' own SQL.
TRAINING_FEATURES_SQL = features.attach_codes_sql(
    cleaning.CLEAN_SALES_SQL, encoding.ENCODE_SHOPS_SQL, encoding.ENCODE_ITEMS_SQL
)
REQUEST_FEATURES_SQL = features.request_codes_sql(encoding.ENCODE_SHOPS_SQL, encoding.ENCODE_ITEMS_SQL)

CATEGORY_MONTH_TOTALS_SQL = f"""
WITH t AS ({TRAINING_FEATURES_SQL}), it AS ({encoding.ENCODE_ITEMS_SQL})
SELECT t.date_block_num, it.type, sum(t.item_cnt_month) AS units, count(*) AS n_pairs
FROM t LEFT JOIN it ON t.item_id = it.item_id GROUP BY ALL
"""

CITY_MONTH_TOTALS_SQL = f"""
WITH t AS ({TRAINING_FEATURES_SQL}), sh AS ({encoding.ENCODE_SHOPS_SQL})
SELECT t.date_block_num, sh.shop_city, sum(t.item_cnt_month) AS units, count(DISTINCT t.shop_id) AS n_shops
FROM t LEFT JOIN sh ON t.shop_id = sh.shop_id GROUP BY ALL
"""
