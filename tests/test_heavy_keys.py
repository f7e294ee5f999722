"""Joins in which one key holds most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescast.operators.coverage import history_join
from salescast.operators.joins import SPREAD_PARTS, heavy_keys, spread_join

LINES = "shop_id long, item_id long, date string, date_block_num int, item_price double, item_cnt_day double"


def test_heavy_keys_are_few_and_found(spark):
    rows = spark.range(4_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"))
    assert [r.k for r in heavy_keys(rows, ["k"], 0.1, 100).collect()] == [7]
    assert heavy_keys(rows, ["k"], 0.1, 2_001).count() == 0
    assert heavy_keys(rows.limit(0), ["k"], 0.1, 0).count() == 0


def test_spread_join_equals_a_plain_one(spark):
    """One hot key, keys without matches on either side, null keys and repeated rows."""
    facts = spark.range(3_000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).alias("k"), (F.col("id") % 900).alias("v"))
    facts = facts.unionByName(spark.createDataFrame([(None, 1), (7, None)], "k long, v long"))
    asked = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (999, "d"), (None, "e"), (3, "c")], "k long, name string")
    for how in ("inner", "left"):
        plain = sorted(asked.join(facts, "k", how).collect(), key=str)
        assert sorted(spread_join(asked, facts, ["k"], how, 0.1, 100).collect(), key=str) == plain
        assert sorted(spread_join(asked, facts, ["k"], how).collect(), key=str) == plain


def test_hot_pair_is_dealt_to_many_tasks(spark):
    lines = spark.range(20_000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(spark.createDataFrame([(1, "a")], "k int, name string"), lines, ["k"], "left", 0.1, 100)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 20_000 and len(sizes) > 4 and max(sizes) < 20_000 * 24 / SPREAD_PARTS


def test_requests_keep_their_history(spark):
    lines = spark.createDataFrame([(1, 1, "01.01.2019", 0, 5.0, 1.0), (1, 1, "02.01.2019", 0, 5.0, 2.0), (2, 9, "02.01.2019", 0, 1.0, 1.0)], LINES)
    requests = spark.createDataFrame([(0, 1, 1), (1, 1, 2), (2, 1, 1)], "ID long, shop_id long, item_id long")
    found = history_join(requests, lines).collect()
    assert sorted((r.ID, r.item_cnt_day) for r in found if r.ID != 1) == [(0, 1.0), (0, 2.0), (2, 1.0), (2, 2.0)]
    assert [(r.shop_id, r.item_id, r.date) for r in found if r.ID == 1] == [(1, 2, None)]
