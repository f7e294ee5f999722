"""Approximate reports within their error bounds, profile laws, streaming against batch,
ingest quarantine and the forecast file round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators import cleaning
from salescast.operators.aggregates import monthly_totals
from salescast.plans import preparation, publishing, reports
from salescast.session import run_path
from salescast.sources import ingest
from salescast.sources.tables import FEATURE_TABLE, Tables, read_csv_table, table_path
from salescast.streaming import incremental, sales_streams
from tests.conftest import duck_for


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_counts_within_five_percent(spark, small):
    got = {r.date_block_num: (r.items, r.shops) for r in reports.approx_distinct_counts(spark, small).collect()}
    exact = duck_for(small).execute(
        "SELECT date_block_num, count(DISTINCT item_id), count(DISTINCT shop_id) FROM sales_train GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for m, items, shops in exact:
        assert abs(got[m][0] - items) <= 0.05 * items and abs(got[m][1] - shops) <= 0.05 * shops


def test_approx_item_median_within_rank_error(spark, small):
    sales = cleaning.drop_outliers(Tables(spark, small).sales).where(F.col("item_price") > 0)
    prices = {}
    for r in sales.select("item_id", "item_price").collect():
        prices.setdefault(r.item_id, []).append(r.item_price)
    for r in reports.approx_item_median_price(spark, small).collect():
        vals = np.sort(prices[r.item_id])
        assert r.n_prices == len(vals)
        ranks = np.flatnonzero(vals == r.median_price)
        mid = (len(vals) - 1) / 2
        assert np.min(np.abs(ranks - mid)) <= max(1.0, 0.01 * len(vals))


def test_approx_box_stats_quartiles_within_rank_error(spark, small):
    approx = {(r.stage, r.column_name): r for r in reports.approx_box_stats(spark, small).collect()}
    exact = {(r.stage, r.column_name): r for r in reports.box_stats(spark, small).collect()}
    assert approx.keys() == exact.keys() and len(approx) == 4
    sales = Tables(spark, small).sales
    for (stage, col), row in approx.items():
        src = sales if stage == "raw" else cleaning.drop_outliers(sales)
        vals = np.sort(np.array([r[0] for r in src.select(col).where(F.col(col).isNotNull()).collect()]))
        n = len(vals)
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.flatnonzero(vals == q)
            assert np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


def test_profile_laws(spark, small):
    profile = reports.table_column_profile(spark, small)
    nulls = reports.null_counts(spark, small)
    counts = {r.table_name: r.row_count for r in reports.table_row_counts(spark, small).collect()}
    joined = profile.join(nulls, ["table_name", "column_name"]).collect()
    assert len(joined) == profile.count() == nulls.count()
    for r in joined:
        assert r.non_null_count + r.null_count == counts[r.table_name]
    types = {(r.table_name, r.column_name): r.data_type for r in profile.collect()}
    assert types[("sales_train", "item_price")] == "double"
    assert types[("feature_table", "item_price_avg")] == "float"
    sales_nulls = {r.column_name: r.null_count for r in nulls.where("table_name = 'sales_train'").collect()}
    expected = duck_for(small).execute(
        "SELECT count(*) FILTER (WHERE item_price IS NULL OR isnan(item_price)) FROM sales_train"
    ).fetchall()[0][0]
    assert sales_nulls["item_price"] == expected


def test_top_correlated_columns(spark, small):
    out = reports.top_correlated_columns(spark, small).collect()
    assert len(out) == 100
    ranks = {r.col_a: r.rank_a for r in out}
    assert ranks["item_cnt_month"] == 1 and sorted(ranks.values()) == list(range(1, 11))
    corr = {(r.col_a, r.col_b): r.corr for r in out}
    for (a, b), v in corr.items():
        assert v is None or (-1 <= v <= 1 and v == pytest.approx(corr[(b, a)]))
    by_rank = sorted(ranks, key=ranks.get)
    label_corr = [corr[(c, "item_cnt_month")] for c in by_rank[1:]]
    present = [v for v in label_corr if v is not None]
    assert present == sorted(present, reverse=True)


def test_request_readiness_and_sequences(spark, small):
    ready = reports.request_readiness(spark, small)
    n_requests = Tables(spark, small).requests.count()
    assert ready.count() == n_requests
    stale = {r.item_id for r in reports.stale_items_report(spark, small).collect()}
    for r in ready.collect():
        assert r.stale == (r.item_id in stale)
    seqs = preparation.lstm_sequences(spark, small)
    row = seqs.first()
    assert len(row.sequence) == 4


def test_streams_equal_batch_results(spark, small):
    sales = Tables(spark, small).sales
    expected = monthly_totals(cleaning.drop_outliers(sales))
    assert same_rows(sales_streams.streaming_monthly_totals(spark, small), expected)
    # A second run resumes from the stream checkpoint and must not count lines twice.
    assert same_rows(sales_streams.streaming_monthly_totals(spark, small), expected)
    assert same_rows(sales_streams.streaming_stale_items(spark, small), reports.stale_items_report(spark, small))
    assert same_rows(sales_streams.streaming_outlier_values(spark, small), reports.outlier_values(spark, small))
    assert same_rows(sales_streams.streaming_request_coverage(spark, small), reports.request_coverage(spark, small))
    assert same_rows(incremental.incremental_monthly_totals(spark, small), expected)
    assert same_rows(incremental.incremental_monthly_totals(spark, small, months=[3, 3]), expected)


def test_ingest_quarantines_bad_dates(spark):
    # Made-up lines: one good, one with an unparseable date, one whose month disagrees.
    rows = [("15.02.2019", 1, 1, 1, 10.0, 1.0), ("31.02.2019", 1, 1, 2, float("nan"), 1.0), ("01.03.2019", 0, 1, 3, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "date string, date_block_num int, shop_id long, item_id long, item_price double, item_cnt_day double")
    good, bad = ingest.validate_sales(df)
    assert [r.item_id for r in good.collect()] == [1]
    reasons = {r.item_id: r.reason for r in bad.collect()}
    assert reasons == {2: "unparseable date", 3: "month does not match date"}
    assert str(good.first().sale_date) == "2019-02-15"


def test_feature_table_quarantine_and_files_per_month(spark, small):
    """Made-up faults beside good rows: each bad row is set aside with its reason, and a month has few files."""
    table = spark.read.parquet(table_path(small, FEATURE_TABLE)).dropDuplicates(["date_block_num", "shop_id", "item_id"])
    one = table.where("date_block_num = 20").orderBy("shop_id", "item_id").limit(4)
    rows = [r.asDict() for r in one.collect()]
    repeated, late, unlabelled, early = (dict(r) for r in rows)
    late["date_block_num"], unlabelled["item_cnt_month"], early["date_block_num"] = 40, None, 34
    good = table.join(one.select("date_block_num", "shop_id", "item_id"), ["date_block_num", "shop_id", "item_id"], "left_anti")
    keep = good.where("date_block_num < 20").select(*table.columns)
    faults = spark.createDataFrame([tuple(r[c] for c in table.columns) for r in (repeated, repeated, late, unlabelled, early)], table.schema)
    data_dir, out = run_path(spark, "faulty"), run_path(spark, "checked")
    keep.unionByName(faults).repartition(20).write.parquet(table_path(data_dir, FEATURE_TABLE))
    stored = ingest.load_feature_table(spark, data_dir, out)
    assert stored.count() == keep.count()
    bad = spark.read.parquet(f"{out}/feature_table_quarantine")
    assert {r.reason: r["count"] for r in bad.groupBy("reason").count().collect()} == {
        "repeated key": 2, "month out of range": 1, "missing label": 1, "label on forecast month": 1,
    }
    assert len(stored.inputFiles()) <= 2 * keep.select("date_block_num").distinct().count()


def test_ingest_jobs_keep_rows(spark, small):
    stored = publishing.sales_ingest(spark, small)
    assert stored.count() == Tables(spark, small).sales.count()
    ft = publishing.feature_table_load(spark, small)
    assert ft.count() == Tables(spark, small).feature_table.count()


def test_csv_names_with_commas_and_quotes(spark):
    path = run_path(spark, "names")
    # A made-up shop name with a comma and doubled quotes.
    df = spark.createDataFrame([(1, 'Город ТЦ "Мега", 5')], "shop_id long, shop_name string")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_csv_table(spark, path, df.schema).collect()
    assert back[0].shop_name == 'Город ТЦ "Мега", 5'


def test_incremental_build_records_finished_months(spark, small):
    from salescast.plans.preparation import data_key
    from salescast.session import output_path

    incremental.incremental_monthly_totals(spark, small)
    table = incremental.MonthlyTotalsTable(spark, output_path(spark, "incremental", data_key(small), "monthly_totals"))
    months = {r[0] for r in Tables(spark, small).sales.select("date_block_num").distinct().collect()}
    assert table.done_months() == months


def test_month_filter_reaches_the_parquet_scan(spark, small):
    from pyspark.sql import functions as F

    lines = cleaning.drop_outliers(Tables(spark, small).sales.where(F.col("date_block_num") == 3))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_block_num), EqualTo(date_block_num,3)" in plan


def test_outlier_bounds_reach_the_parquet_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = cleaning.drop_outliers(Tables(spark, small).stored_sales)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(item_cnt_day,1001.0)" in plan and "LessThan(item_price,300000.0)" in plan
