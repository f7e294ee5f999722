"""Stored results are reused for the same input only, and months with changed lines are rebuilt."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescast.session import rows_digest, run_path, store_table
from salescast.sources.tables import Tables
from salescast.streaming.incremental import MonthlyTotalsTable, incremental_monthly_totals


def test_digest_sees_changed_values_only(spark):
    rows = spark.range(50).select("id", (F.col("id") / 7).alias("x"))
    assert rows_digest(rows) == rows_digest(rows.orderBy(F.desc("id")))
    assert rows_digest(rows) != rows_digest(rows.withColumn("x", F.when(F.col("id") == 3, 0.0).otherwise(F.col("x"))))
    assert rows_digest(rows) != rows_digest(rows.where("id > 0"))


def test_changed_months_are_rebuilt(spark, small, monkeypatch):
    folder = run_path(spark, "months")
    sales = Tables(spark, small).sales.where("date_block_num between 2 and 4")
    path = f"{folder}/sales_train.parquet"
    store_table(sales, path)
    before = {tuple(r) for r in incremental_monthly_totals(spark, folder).collect()}
    # Made up for the test: month 3 loses all its lines but for the first item's, and month 4 all of them.
    one = sales.where("date_block_num = 3").agg(F.min("item_id")).first()[0]
    store_table(sales.where((F.col("date_block_num") == 2) | (F.col("date_block_num") == 3) & (F.col("item_id") == one)), path)
    built = []
    real = MonthlyTotalsTable.build_month
    monkeypatch.setattr(MonthlyTotalsTable, "build_month", lambda self, sales, month, digest: (built.append(month), real(self, sales, month, digest)))
    after = {tuple(r) for r in incremental_monthly_totals(spark, folder).collect()}
    assert after == {r for r in before if r[0] == 2 or r[0] == 3 and r[2] == one} and built == [3, 4]
    # Late lines of month 3 come in, and nothing else changes.
    late = sales.where("date_block_num = 3").where(F.col("item_id") != one)
    late.write.mode("append").parquet(path)
    assert {tuple(r) for r in incremental_monthly_totals(spark, folder).collect()} == {r for r in before if r[0] != 4} and built == [3, 4, 3]
    incremental_monthly_totals(spark, folder)
    assert built == [3, 4, 3]
    incremental_monthly_totals(spark, folder, months=[2])
    assert built == [3, 4, 3, 2]
