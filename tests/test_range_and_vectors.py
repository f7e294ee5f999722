"""Item summaries, sparse vectors, error groups and forecasts of arriving requests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salescast.operators import profiling
from salescast.operators.aggregates import KEY
from salescast.plans import item_range
from salescast.plans.feature_vectors import feature_names, feature_vectors, with_vectors
from salescast.plans.preparation import prepare
from salescast.session import run_path, store_table
from salescast.sources.tables import INPUT_TABLES, REQUESTS, Tables, table_path
from salescast.streaming.request_forecast import streaming_request_forecast
from tests.conftest import duck_for


def test_item_range_changes_match_exact_counts(spark, small):
    found = {(r.month_a, r.month_b): tuple(r)[2:] for r in item_range.item_range_changes(spark, small).collect()}
    exact = {r[:2]: r[2:] for r in duck_for(small).execute(item_range.ITEM_RANGE_CHANGES_SQL).fetchall()}
    assert found == exact  # so few items that sketches hold them all


def test_sketches_of_many_items_stay_within_bounds(spark):
    # Made-up lines: 200,000 items in month 0, the upper half and 100,000 new ones in month 1.
    sales = spark.range(400_000).select((F.col("id") >= 200_000).cast("int").alias("date_block_num"), "id")
    sales = sales.select("date_block_num", F.when(F.col("id") < 200_000, F.col("id")).otherwise(F.col("id") - 100_000).alias("item_id"))
    months = item_range.item_sketches(sales, run_path(spark, "sketches"))
    a, b = (months.where(F.col("date_block_num") == m).select(F.col("items").alias(x)) for m, x in ((0, "a"), (1, "b")))
    both = a.crossJoin(b).select(F.theta_sketch_estimate(F.theta_intersection("a", "b"))).first()[0]
    assert abs(both - 100_000) < 0.02 * 300_000


def test_only_new_months_are_summarised(spark, small):
    path, sales = run_path(spark, "summaries"), Tables(spark, small).sales
    item_range.item_sketches(sales.where("date_block_num < 5"), path)
    # Earlier months' items are hidden now; only the month column may be read again.
    hidden = F.when(F.col("date_block_num") < 5, F.raise_error(F.lit("read again"))).otherwise(F.col("item_id")).cast("long")
    months = item_range.item_sketches(sales.where("date_block_num < 7").withColumn("item_id", hidden), path)
    assert sorted(r.date_block_num for r in months.collect()) == list(range(7))


def test_vectors_keep_numbers_and_order_names(spark):
    # Made-up dimensions: an empty text, a NULL one, and a text that no training row has.
    shops = spark.createDataFrame([(0, "b", "x"), (1, "а", None), (2, "new", "x")], "shop_id long, shop_city string, shop_type string")
    items = spark.createDataFrame([(5, "", "s"), (6, "t", "s")], "item_id long, type string, subtype string")
    dimensions = {"shop_id": shops, "item_id": items}
    rows = spark.createDataFrame([(0, 5), (1, 6)], "shop_id long, item_id long")
    names = feature_names(rows, dimensions)
    order = [r.name for r in names.orderBy("position").collect()]
    assert order == sorted(["item_id", "shop_id", "shop_city=b", "shop_city=а", "shop_type=x", "type=", "type=t", "subtype=s"])
    asked = spark.createDataFrame([(0, 5), (1, 6), (2, 99)], "shop_id long, item_id long")
    found = {r.shop_id: {order[p]: w for p, w in zip(r.positions, r.weights, strict=True)} for r in with_vectors(asked, names, dimensions).collect()}
    assert found[0] == {"item_id": 5, "shop_city=b": 1, "shop_type=x": 1, "type=": 1, "subtype=s": 1}
    assert found[1] == {"item_id": 6, "shop_id": 1, "shop_city=а": 1, "type=t": 1, "subtype=s": 1}
    assert found[2] == {"item_id": 99, "shop_id": 2, "shop_type=x": 1}


def test_feature_vectors_cover_training_and_requests(spark, small):
    found, p = feature_vectors(spark, small), prepare(spark, small)
    assert found.where("date_block_num < 34").select(*KEY, "item_cnt_month").exceptAll(p.training.select(*KEY, "item_cnt_month")).count() == 0
    assert found.count() == p.training.count() + p.requests.select("shop_id", "item_id").distinct().count()
    assert found.select("size").distinct().count() == 1
    assert found.where(F.array_sort("positions") != F.col("positions")).count() == 0


def copied_inputs(spark, source, requests):
    """A data folder with all tables of ``source`` but other requests."""
    folder = run_path(spark, "inputs")
    for name in INPUT_TABLES:
        store_table(requests if name == REQUESTS else spark.read.parquet(table_path(source, name)), table_path(folder, name))
    return folder


def test_sketched_box_statistics_of_few_values(spark):
    # Made-up lines of two months; one has no quantity, and one isn't kept.
    rows = [(0, float(i), 1.0) for i in range(9)] + [(1, 1000.0, 1.0), (1, None, 1.0), (1, 4.0, 9.0)]
    lines = spark.createDataFrame(rows, "date_block_num int, x double, price double")
    path, kept = run_path(spark, "quantiles"), F.col("price") < 5
    found = {(r.stage, r.column_name): tuple(r)[2:] for r in profiling.approx_box_stats(lines, ["x"], kept, path).collect()}
    exact = profiling.box_stats(profiling.long_values(lines, ["x"], {"raw": None, "filtered": kept}))
    for r in exact.collect():
        assert found[r.stage, r.column_name][3:] == tuple(r)[5:]
    assert profiling.approx_box_stats(lines.limit(0), ["x"], kept, run_path(spark, "no_quantiles")).count() == 0
