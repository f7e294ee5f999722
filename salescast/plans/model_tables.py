"""Tables to check or fit models on: key checks, the zero-filled panel and the monthly feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators import cleaning, encoding
from salescast.operators.aggregates import KEY, MONTH, monthly_totals
from salescast.operators.features import FORECAST_MONTH, LABEL
from salescast.plans.boosted_models import early_stopping_forecast
from salescast.plans.preparation import TRAINING_FEATURES_SQL, data_key, prepare
from salescast.session import output_path, run_path, store_table
from salescast.sources.tables import CATEGORIES, FEATURE_TABLE_SCHEMA, ITEMS, REQUESTS, SALES, SHOPS, TEMPLATE, Tables

# Columns and the tables that must hold their values.
LINKS = [
    (SALES, "shop_id", SHOPS), (REQUESTS, "shop_id", SHOPS), (SALES, "item_id", ITEMS), (REQUESTS, "item_id", ITEMS),
    (ITEMS, "item_category_id", CATEGORIES), (REQUESTS, "ID", TEMPLATE), (TEMPLATE, "ID", REQUESTS),
]
LAGS = [1, 2, 3, 6, 12]


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct values per key column that are missing from the table they refer to."""
    t = Tables(spark, data_dir)

    def check(source: str, column: str, target: str) -> DataFrame:
        counts = t.read(source).groupBy(column).agg(F.count("*").alias("n"))
        known = t.read(target).select(column).distinct().withColumn("known", F.lit(True))
        missing = F.col("known").isNull()
        return counts.join(known, column, "left").agg(
            F.lit(f"{source}.{column}").alias("source"),
            F.lit(target).alias("target"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("unmatched_rows"),
            F.count(F.when(missing, F.col(column))).alias("unmatched_values"),
        )

    return reduce(DataFrame.unionByName, [check(*link) for link in LINKS])


def zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a shop and an item that traded in a month, with 0 units where the pair has no line."""
    sales = cleaning.clean_sales(Tables(spark, data_dir).stored_sales)
    totals = store_table(monthly_totals(sales).select(*KEY, LABEL), run_path(spark, "monthly_totals"))
    pairs = totals.select(MONTH, "shop_id").distinct().join(totals.select(MONTH, "item_id").distinct(), MONTH)
    return pairs.join(totals, KEY, "left").select(
        *KEY, F.coalesce(LABEL, F.lit(0.0)).alias(LABEL), F.col(LABEL).isNotNull().alias("sold")
    )


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    """Where the feature table built from ``data_dir`` is stored."""
    return output_path(spark, "feature_table", data_key(data_dir))


def forecast_from_built_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The early-stopped forecast, from the feature table that :func:`feature_table_build` stored last."""
    features = spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(feature_table_path(spark, data_dir))
    return early_stopping_forecast(spark, data_dir, features)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly feature table (stored): observed rows, and the requested pairs for the month to forecast.

    It replaces the one stored before; :func:`forecast_from_built_features` forecasts from it.
    Lags and past prices come from windows over months, so no row sees its own or a later month.
    """
    p = prepare(spark, data_dir)
    wanted = p.tables.requests.select(
        F.lit(FORECAST_MONTH).alias(MONTH), "shop_id", "item_id", F.lit(None).cast("double").alias(LABEL)
    )
    rows = p.training.select(*KEY, LABEL).unionByName(wanted.distinct())
    pair = Window.partitionBy("shop_id", "item_id").orderBy(MONTH)
    lags = [F.max(LABEL).over(pair.rangeBetween(-k, -k)).alias(f"{LABEL}_lag_{k}") for k in LAGS]

    # One row per item and month, so that an item sold in every shop stays small.
    prices = p.clean_sales.groupBy("item_id", MONTH).agg(F.sum("item_price").alias("total"), F.count("item_price").alias("n"))
    months = prices.withColumn("first", F.col(MONTH)).unionByName(
        wanted.select("item_id", MONTH).distinct(), allowMissingColumns=True
    )
    item = Window.partitionBy("item_id").orderBy(MONTH)
    before = item.rangeBetween(Window.unboundedPreceding, -1)
    past = months.select(
        "item_id",
        MONTH,
        F.coalesce(F.col(MONTH) - F.min("first").over(item), F.lit(0)).alias("item_age_months"),
        F.try_divide(F.sum("total").over(before), F.sum("n").over(before)).alias("item_price_avg"),
    )
    built = (
        rows.select(*KEY, LABEL, *lags, (F.col(MONTH) % 12 + 1).alias("month"))
        .join(past, ["item_id", MONTH])
        .join(p.shops.select("shop_id", "shop_city_code", "shop_type_code"), "shop_id", "left")
        .join(p.items.select("item_id", "item_category_id", "type_code", "subtype_code"), "item_id", "left")
    )
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_TABLE_SCHEMA.fields]
    return store_table(built.select(*columns), feature_table_path(spark, data_dir))


# Reference SQL (DuckDB, over views named after the input tables).
UNMATCHED_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}.{c}' AS source, '{t}' AS target, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {t} t WHERE t.{c} = s.{c})) AS unmatched_rows,
       count(DISTINCT s.{c}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {t} t WHERE t.{c} = s.{c})) AS unmatched_values
FROM {s} s"""
    for s, c, t in LINKS
)

ZERO_FILLED_PANEL_SQL = f"""
WITH c AS ({cleaning.CLEAN_SALES_SQL}),
p AS (SELECT * FROM (SELECT DISTINCT date_block_num, shop_id FROM c)
      JOIN (SELECT DISTINCT date_block_num, item_id FROM c) USING (date_block_num))
SELECT p.date_block_num, p.shop_id, p.item_id, coalesce(sum(c.item_cnt_day), 0) AS item_cnt_month,
       count(c.shop_id) > 0 AS sold
FROM p LEFT JOIN c USING (date_block_num, shop_id, item_id) GROUP BY p.date_block_num, p.shop_id, p.item_id
"""

FEATURE_TABLE_BUILD_SQL = f"""
WITH c AS ({cleaning.CLEAN_SALES_SQL}), t AS ({TRAINING_FEATURES_SQL}),
sh AS ({encoding.ENCODE_SHOPS_SQL}), it AS ({encoding.ENCODE_ITEMS_SQL}),
r AS (SELECT date_block_num, shop_id, item_id, item_cnt_month FROM t
      UNION ALL SELECT DISTINCT 34, shop_id, item_id, CAST(NULL AS DOUBLE) FROM forecast_requests)
SELECT r.date_block_num, r.shop_id, r.item_id, r.item_cnt_month, sh.shop_city_code, sh.shop_type_code,
       it.item_category_id, it.type_code, it.subtype_code, r.date_block_num % 12 + 1 AS month,
       coalesce(r.date_block_num - (SELECT min(date_block_num) FROM t WHERE t.item_id = r.item_id), 0) AS item_age_months,
       (SELECT avg(item_price) FROM c WHERE c.item_id = r.item_id AND c.date_block_num < r.date_block_num)::FLOAT AS item_price_avg,
       {", ".join(f"l{k}.item_cnt_month::FLOAT AS item_cnt_month_lag_{k}" for k in LAGS)}
FROM r LEFT JOIN sh ON r.shop_id = sh.shop_id LEFT JOIN it ON r.item_id = it.item_id
{" ".join(f"LEFT JOIN t l{k} ON l{k}.shop_id = r.shop_id AND l{k}.item_id = r.item_id AND l{k}.date_block_num = r.date_block_num - {k}" for k in LAGS)}
"""
