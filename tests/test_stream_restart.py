"""Streams over sales that arrive as many files, in two waves with a restart between."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescast.operators import cleaning
from salescast.operators.aggregates import monthly_totals
from salescast.plans import reports
from salescast.session import run_path
from salescast.sources.tables import REQUESTS, SALES, Tables, table_path, with_nan_as_null
from salescast.streaming import sales_streams


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_with_late_files_neither_loses_nor_double_counts(spark, small):
    src = Tables(spark, small)
    sales = spark.read.parquet(table_path(small, SALES))
    data_dir = run_path(spark, "stream_input")
    spark.read.parquet(table_path(small, REQUESTS)).write.parquet(table_path(data_dir, REQUESTS))
    target = table_path(data_dir, SALES)
    # First wave: most lines of months before 20, one file per month. The second wave,
    # written after the first run stops, holds months 20 on plus a tenth of the early
    # lines, so early months also receive late lines.
    late_share = F.abs(F.hash("date", "shop_id", "item_id")) % 10 == 0
    first = sales.where((F.col("date_block_num") < 20) & ~late_share)
    second = sales.where((F.col("date_block_num") >= 20) | late_share)
    first.repartition(F.col("date_block_num")).write.mode("append").parquet(target)
    spark.conf.set(sales_streams.MAX_FILES_CONF, "3")
    try:
        partial = sales_streams.streaming_monthly_totals(spark, data_dir)
        assert same_rows(partial, monthly_totals(cleaning.drop_outliers(with_nan_as_null(first))))
        second.repartition(F.col("date_block_num")).write.mode("append").parquet(target)
        full = sales_streams.streaming_monthly_totals(spark, data_dir)
        stale = sales_streams.streaming_stale_items(spark, data_dir)
        coverage = sales_streams.streaming_request_coverage(spark, data_dir)
    finally:
        spark.conf.unset(sales_streams.MAX_FILES_CONF)
    all_sales = src.read(SALES)
    assert same_rows(full, monthly_totals(cleaning.drop_outliers(all_sales)))
    assert same_rows(stale, reports.stale_items_report(spark, small))
    assert same_rows(coverage, reports.request_coverage(spark, small))
