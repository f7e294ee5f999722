"""Profiling and data-quality reports over the input tables.

Each job takes ``(spark, data_dir)`` and returns a small report DataFrame. Reports that
profile "every input table" read the stored files as they are, so they describe every
stored column with its stored type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import cleaning, coverage, profiling
from salescast.operators.aggregates import (
    monthly_totals,
    pivot_periods,
    stale_in_requests,
    stale_items,
)
from salescast.operators import encoding
from salescast.operators.features import FEATURES, split_by_period
from salescast.operators.features import request_features as build_request_features
from salescast.operators.evaluation import rmse_column
from salescast.operators.joins import sized_broadcast
from salescast.operators.quantiles import approx_quantiles
from salescast.plans.preparation import data_key
from salescast.session import output_path, run_path, store_table
from salescast.sources.tables import (
    INPUT_TABLES,
    LAG_COLUMNS,
    REQUESTS,
    SALES,
    Tables,
    table_path,
)

SALES_NUMERIC = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]
# The item catalog is broadcast to sales lines when it has at most this many rows.
ITEM_BROADCAST_ROWS = 5_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per input table, repeats included."""
    return _union([profiling.row_count(_stored(spark, data_dir, t), t) for t in INPUT_TABLES])


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profiling.column_profile(_stored(spark, data_dir, t), t) for t in INPUT_TABLES])


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column with its Spark SQL type and count of present (non-NULL, non-NaN) values."""
    return _profiles(spark, data_dir).select("table_name", "column_name", "data_type", "non_null_count")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in float columns) per column of every input table."""
    return _profiles(spark, data_dir).select("table_name", "column_name", "null_count")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct shops, items and months in sales; distinct shops and items requested."""
    t = Tables(spark, data_dir)
    return profiling.distinct_counts(t.sales, SALES, ["shop_id", "item_id", "date_block_num"]).unionByName(
        profiling.distinct_counts(t.requests, REQUESTS, ["shop_id", "item_id"])
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct items and shops selling per month (HyperLogLog++, 1% error)."""
    return profiling.approx_distinct_by(
        Tables(spark, data_dir).sales, "date_block_num", {"items": "item_id", "shops": "shop_id"}
    )


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct daily quantities above 1001 and prices above 300000 in raw sales."""
    return profiling.outlier_values(
        Tables(spark, data_dir).sales,
        {"item_cnt_day": cleaning.MAX_DAILY_QUANTITY, "item_price": cleaning.MAX_PRICE},
    )


def sales_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten raw sales rows in (month, shop, item, date, price, quantity) order."""
    order = ["date_block_num", "shop_id", "item_id", "date", "item_price", "item_cnt_day"]
    top = profiling.head(Tables(spark, data_dir).sales, 10, order)
    return top.select("row_number", *cleaning.SALES_COLUMNS)


def _box_input(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = Tables(spark, data_dir).sales
    cols = ["item_cnt_day", "item_price"]
    return profiling.long_values(sales, cols, {"raw": None, "filtered": cleaning.outlier_filter()})


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of quantity and price, raw and filtered."""
    return profiling.box_stats(_box_input(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`box_stats`, with quartiles from stored monthly sketches, for tables too large for exact ranks."""
    path = output_path(spark, "quantile_sketches", data_key(data_dir))
    return profiling.approx_box_stats(Tables(spark, data_dir).sales, ["item_cnt_day", "item_price"], cleaning.outlier_filter(), path)


def approx_item_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive price per item after the outlier filter (exact counts)."""
    kept = cleaning.drop_outliers(Tables(spark, data_dir).stored_sales).where(F.col("item_price") > 0)
    med = approx_quantiles(kept, "item_price", [0.5], ["median_price"], by=["item_id"], accuracy=1000)
    return med.select("item_id", "median_price", F.col("n").cast("long").alias("n_prices"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric sales columns, pairwise complete."""
    return profiling.correlation_long(Tables(spark, data_dir).sales, SALES_NUMERIC)


FEATURE_TABLE_NUMERIC = [
    "date_block_num",
    "shop_id",
    "item_id",
    "item_cnt_month",
    "shop_city_code",
    "shop_type_code",
    "item_category_id",
    "type_code",
    "subtype_code",
    "month",
    "item_age_months",
    "item_price_avg",
    *LAG_COLUMNS,
]

TOP_CORRELATED_SCHEMA = T.StructType(
    [
        T.StructField("rank_a", T.IntegerType()),
        T.StructField("col_a", T.StringType()),
        T.StructField("rank_b", T.IntegerType()),
        T.StructField("col_b", T.StringType()),
        T.StructField("corr", T.DoubleType()),
    ]
)


def top_correlated_columns(spark: SparkSession, data_dir: str, k: int = 10, target: str = "item_cnt_month") -> DataFrame:
    """The k feature-table columns most positively correlated with the label, and their sub-matrix.

    Two aggregation passes: every column against the label, then the pairs among the k
    kept columns; the ranking itself runs on that one row of correlations.
    """
    rows = Tables(spark, data_dir).feature_table.where(F.col("date_block_num") <= 33)
    with_label = [(c, target) for c in FEATURE_TABLE_NUMERIC]
    label_corr = {
        r.col_a: r.corr
        for r in profiling.correlation_long(rows, FEATURE_TABLE_NUMERIC, with_label).collect()
        if r.col_b == target
    }

    def rank_key(c: str):
        r = label_corr[c]
        return (0 if c == target else 1, r is None, -(r if r is not None else 0.0), c)

    ranked = sorted(FEATURE_TABLE_NUMERIC, key=rank_key)[:k]
    pairs = [(a, b) for i, a in enumerate(ranked) for b in ranked[i:]]
    matrix = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_long(rows, ranked, pairs).collect()}
    out = [
        (i + 1, a, j + 1, b, matrix[(a, b)])
        for i, a in enumerate(ranked)
        for j, b in enumerate(ranked)
    ]
    return spark.createDataFrame(out, TOP_CORRELATED_SCHEMA)


def monthly_totals_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily quantities summed per month, shop and item."""
    return monthly_totals(Tables(spark, data_dir).sales)


def item_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-by-month table of raw quantity sums, zero-filled, one column per month 0..33."""
    return pivot_periods(Tables(spark, data_dir).sales)


def stale_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose net raw quantity from month 21 on is exactly zero."""
    return stale_items(Tables(spark, data_dir).sales)


def stale_requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested items and how many of them are stale."""
    t = Tables(spark, data_dir)
    return stale_in_requests(t.requests, stale_items(t.sales))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage.classify_coverage(t.requests, cleaning.clean_sales(t.stored_sales))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """History class of each forecast request: pair_seen, item_only or no_data.

    The classified requests are stored, and the count per class is written beside them
    as a small JSON report.
    """
    stored = store_table(_classified(spark, data_dir), run_path(spark, "request_coverage"))
    report = output_path(spark, "reports", data_key(data_dir), "request_coverage_counts")
    coverage.coverage_counts(stored).coalesce(1).write.mode("overwrite").json(report)
    return stored


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of requests in each history class (all three classes always listed)."""
    return coverage.coverage_counts(_classified(spark, data_dir))


def request_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with each cleaned sales row of its shop and item (one NULL row if none)."""
    t = Tables(spark, data_dir)
    return coverage.history_join(t.requests, cleaning.clean_sales(t.stored_sales))


def request_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: history class, stale flag and whether all four model features exist."""
    t = Tables(spark, data_dir)
    cov = coverage.classify_coverage(t.requests, cleaning.clean_sales(t.stored_sales))
    feats = build_request_features(
        t.requests, encoding.encode_shops(t.shops), encoding.encode_items(t.items, t.categories)
    )
    return coverage.readiness(cov, stale_items(t.sales), feats, FEATURES)


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("predictor", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def holdout_rmse(spark: SparkSession, data_dir: str, valid: int = 33) -> DataFrame:
    """Month-33 RMSE of last month's value and of the training mean as reference forecasts."""
    ft = Tables(spark, data_dir).feature_table
    train_mean = (
        ft.where((F.col("date_block_num") < valid) & F.col("item_cnt_month").isNotNull())
        .agg(F.avg("item_cnt_month").alias("m"))
        .select("m")
        .scalar()
    )
    scored = ft.where((F.col("date_block_num") == valid) & F.col("item_cnt_month").isNotNull())
    y = F.col("item_cnt_month")
    lag = F.coalesce(F.col("item_cnt_month_lag_1").cast("double"), F.lit(0.0))
    wide = scored.agg(
        F.count(F.lit(1)).alias("n"),
        rmse_column(y, lag).alias("lag_1"),
        rmse_column(y, train_mean).alias("train_mean"),
    )
    return wide.select(
        F.inline(
            F.array(
                F.struct(F.lit("lag_1").alias("predictor"), F.col("n").cast("long").alias("n"), F.col("lag_1").alias("rmse")),
                F.struct(F.lit("train_mean").alias("predictor"), F.col("n").cast("long").alias("n"), F.col("train_mean").alias("rmse")),
            )
        )
    )


def forecast_month_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows labelled train (< 33), valid (33) or forecast (34)."""
    ft = Tables(spark, data_dir).feature_table
    return split_by_period(ft).select("date_block_num", "shop_id", "item_id", "item_cnt_month", "split")


# Reference SQL (DuckDB, over views named after the input tables) for the reports that
# have one exact answer.
_SALES_NAN = """SELECT date, date_block_num, shop_id, item_id,
         CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS item_price,
         CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END AS item_cnt_day
  FROM sales_train"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INPUT_TABLES
)

DISTINCT_COUNTS_SQL = """
SELECT 'sales_train' AS table_name, 'shop_id' AS column_name, count(DISTINCT shop_id) AS distinct_count FROM sales_train
UNION ALL SELECT 'sales_train', 'item_id', count(DISTINCT item_id) FROM sales_train
UNION ALL SELECT 'sales_train', 'date_block_num', count(DISTINCT date_block_num) FROM sales_train
UNION ALL SELECT 'forecast_requests', 'shop_id', count(DISTINCT shop_id) FROM forecast_requests
UNION ALL SELECT 'forecast_requests', 'item_id', count(DISTINCT item_id) FROM forecast_requests
"""

OUTLIER_VALUES_SQL = f"""
WITH s AS ({_SALES_NAN})
SELECT DISTINCT 'item_cnt_day' AS column_name, item_cnt_day AS value FROM s WHERE item_cnt_day > 1001
UNION ALL
SELECT DISTINCT 'item_price', item_price FROM s WHERE item_price > 300000
"""

SALES_HEAD_SQL = f"""
WITH s AS ({_SALES_NAN})
SELECT CAST(row_number() OVER (ORDER BY date_block_num NULLS FIRST, shop_id NULLS FIRST,
            item_id NULLS FIRST, date NULLS FIRST, item_price NULLS FIRST, item_cnt_day NULLS FIRST) AS INT)
         AS row_number, *
FROM s ORDER BY row_number LIMIT 10
"""

BOX_STATS_SQL = f"""
WITH s AS ({_SALES_NAN}),
l AS (SELECT 'raw' AS stage, 'item_cnt_day' AS column_name, item_cnt_day AS value FROM s
      UNION ALL SELECT 'raw', 'item_price', item_price FROM s
      UNION ALL SELECT 'filtered', 'item_cnt_day', item_cnt_day FROM s WHERE item_cnt_day < 1001 AND item_price < 300000
      UNION ALL SELECT 'filtered', 'item_price', item_price FROM s WHERE item_cnt_day < 1001 AND item_price < 300000),
q AS (SELECT stage, column_name,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT q.stage, q.column_name, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outlier_count
FROM q JOIN l ON q.stage = l.stage AND q.column_name = l.column_name AND l.value IS NOT NULL
GROUP BY q.stage, q.column_name, q.q1, q.median, q.q3
"""


def _corr_sql(source: str, cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            r = (
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL "
                f"WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 "
                f"OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
                f"ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END"
            )
            if a == b:
                r = f"CASE WHEN ({r}) IS NULL THEN NULL ELSE 1.0 END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(({r}) AS DOUBLE) AS corr FROM src")
    return f"WITH src AS ({source})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql(_SALES_NAN, SALES_NUMERIC)

_REQUEST_COVERAGE_CORE = """
c AS (SELECT * FROM clean),
pairs AS (SELECT DISTINCT shop_id, item_id FROM c
          WHERE date IS NOT NULL AND date_block_num IS NOT NULL AND shop_id IS NOT NULL
            AND item_id IS NOT NULL AND item_price IS NOT NULL AND item_cnt_day IS NOT NULL),
items AS (SELECT DISTINCT item_id FROM c),
cov AS (SELECT r.ID, r.shop_id, r.item_id,
               CASE WHEN p.item_id IS NOT NULL THEN 'pair_seen'
                    WHEN i.item_id IS NULL THEN 'no_data' ELSE 'item_only' END AS coverage
        FROM forecast_requests r
        LEFT JOIN pairs p ON r.shop_id = p.shop_id AND r.item_id = p.item_id
        LEFT JOIN items i ON r.item_id = i.item_id)
"""

REQUEST_COVERAGE_SQL = (
    f"WITH clean AS ({cleaning.CLEAN_SALES_SQL}),{_REQUEST_COVERAGE_CORE}SELECT * FROM cov"
)

COVERAGE_COUNTS_SQL = (
    f"WITH clean AS ({cleaning.CLEAN_SALES_SQL}),{_REQUEST_COVERAGE_CORE}"
    "SELECT k.coverage, CAST(count(cov.ID) AS BIGINT) AS requests "
    "FROM (VALUES ('pair_seen'), ('item_only'), ('no_data')) k(coverage) "
    "LEFT JOIN cov ON cov.coverage = k.coverage GROUP BY k.coverage"
)

REQUEST_SALES_HISTORY_SQL = f"""
WITH c AS ({cleaning.CLEAN_SALES_SQL})
SELECT r.ID, r.shop_id, r.item_id, c.date, c.date_block_num, c.item_price, c.item_cnt_day
FROM forecast_requests r LEFT JOIN c ON r.shop_id = c.shop_id AND r.item_id = c.item_id
"""

HOLDOUT_RMSE_SQL = """
WITH f AS (SELECT date_block_num, item_cnt_month,
                  CASE WHEN isnan(item_cnt_month_lag_1) THEN NULL ELSE item_cnt_month_lag_1 END AS lag1
           FROM feature_table),
m AS (SELECT avg(item_cnt_month) AS mu FROM f
      WHERE date_block_num < 33 AND item_cnt_month IS NOT NULL AND NOT isnan(item_cnt_month)),
s AS (SELECT * FROM f WHERE date_block_num = 33 AND item_cnt_month IS NOT NULL AND NOT isnan(item_cnt_month))
SELECT 'lag_1' AS predictor, count(*) AS n, sqrt(avg(power(item_cnt_month - coalesce(lag1, 0), 2))) AS rmse FROM s
UNION ALL
SELECT 'train_mean', count(*), sqrt(avg(power(item_cnt_month - (SELECT mu FROM m), 2))) FROM s
"""

FORECAST_MONTH_SPLIT_SQL = """
SELECT date_block_num, shop_id, item_id,
       CASE WHEN isnan(item_cnt_month) THEN NULL ELSE item_cnt_month END AS item_cnt_month,
       CASE WHEN date_block_num < 33 THEN 'train' WHEN date_block_num = 33 THEN 'valid' ELSE 'forecast' END AS split
FROM feature_table WHERE date_block_num <= 34
"""


def sales_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw daily sales line with its item's category id (NULL for items not in the catalog).

    The catalog side holds one row per item; it is broadcast when a count shows it small,
    otherwise both sides are shuffled on item_id.
    """
    t = Tables(spark, data_dir)
    cats = sized_broadcast(t.items.select("item_id", "item_category_id"), ITEM_BROADCAST_ROWS)
    return t.sales.join(cats, "item_id", "left").select(*cleaning.SALES_COLUMNS, "item_category_id")


SALES_WITH_CATEGORY_SQL = f"""
WITH s AS ({_SALES_NAN})
SELECT s.*, i.item_category_id FROM s LEFT JOIN item_catalog i ON s.item_id = i.item_id
"""
