"""Ingest with validation: good rows become a month-partitioned table, bad rows are
quarantined beside it with the reason they failed.

Both jobs read with a declared schema and write with ``overwrite``, so a rerun replaces
the earlier output. Validation is a set of column expressions plus, for keys, one
windowed count per key; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.sources.tables import (
    FEATURE_TABLE,
    SALES,
    nan_to_null,
    read_parquet_table,
    with_nan_as_null,
)

DATE_FORMAT = "dd.MM.yyyy"
FIRST_YEAR = 2019
MONTH = "date_block_num"


def _split(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def validate_sales(sales: DataFrame, first_year: int = FIRST_YEAR) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined): parse ``date`` and check it agrees with the month index."""
    day = F.try_to_date(F.col("date"), DATE_FORMAT)
    with_day = sales.withColumn("item_price", nan_to_null(F.col("item_price"))).withColumn("sale_date", day)
    expected = (F.year("sale_date") - F.lit(first_year)) * 12 + F.month("sale_date") - 1
    reason = (
        F.when(F.col("sale_date").isNull(), F.lit("unparseable date"))
        .when(F.col(MONTH).isNull(), F.lit("missing month"))
        .when(F.col(MONTH) != expected, F.lit("month does not match date"))
    )
    return _split(with_day, reason)


def _store_checked(good: DataFrame, bad: DataFrame, path: str) -> DataFrame:
    """Write good rows to ``path``, a folder for each month, and the others beside it; returns the stored good rows.

    Rows are brought together by month first, a large month in several parts, so that a month has few files.
    """
    good.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(path)
    bad.write.mode("overwrite").parquet(f"{path}_quarantine")
    stored = good.sparkSession.read.parquet(path)
    return stored.select(*[F.col(c).cast(good.schema[c].dataType) for c in good.columns])


def ingest_sales(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validated daily sales written partitioned by month; returns the stored good rows."""
    raw = read_parquet_table(spark, data_dir, SALES, nan_as_null=False)
    return _store_checked(*validate_sales(raw), f"{out_dir}/sales")


def validate_feature_table(ft: DataFrame, forecast_month: int = 34) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined): keys must occur once, months lie in 0..forecast_month, and the
    label must be NULL exactly on forecast-month rows. A repeated key quarantines all its rows.
    """
    key = [MONTH, "shop_id", "item_id"]
    counted = with_nan_as_null(ft).withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    m = F.col(MONTH)
    label_missing = F.col("item_cnt_month").isNull()
    reason = (
        F.when(F.col("_copies") > 1, F.lit("repeated key"))
        .when(m.isNull() | (m < 0) | (m > forecast_month), F.lit("month out of range"))
        .when(label_missing & (m != forecast_month), F.lit("missing label"))
        .when(~label_missing & (m == forecast_month), F.lit("label on forecast month"))
    )
    good, bad = _split(counted, reason)
    return good.drop("_copies"), bad.drop("_copies")


def load_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validated feature table written partitioned by month; returns the stored good rows."""
    ft = read_parquet_table(spark, data_dir, FEATURE_TABLE, nan_as_null=False)
    return _store_checked(*validate_feature_table(ft), f"{out_dir}/feature_table")
