"""Hand-built inputs for the corner cases of cleaning, encoding, aggregation and folds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from salescast.functions.text import (
    ALL_CATEGORY_REPAIRS,
    SHOP_TYPE_KEYWORDS,
    classify_keyword,
    first_token,
    normalize_name,
)
from salescast.operators import aggregates, cleaning, coverage, encoding, profiling
from salescast.operators.ensemble import blend
from salescast.operators.folds import assign_folds
from salescast.operators.quantiles import exact_quantiles
from salescast.sources.tables import SALES_SCHEMA


def sales_rows(spark, rows):
    """Daily sales lines built for one test (dates are placeholders)."""
    full = [("01.01.2019", m, s, i, p, q) for (m, s, i, p, q) in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_outlier_bounds_differ_between_filter_and_report(spark):
    df = sales_rows(spark, [(0, 1, 1, 10.0, q) for q in (-1.0, 1000.0, 1001.0, 1002.0, None)])
    kept = sorted(r.item_cnt_day for r in cleaning.drop_outliers(df).collect())
    assert kept == [-1.0, 1000.0]
    listed = profiling.outlier_values(df, {"item_cnt_day": 1001.0}).collect()
    assert [r.value for r in listed] == [1002.0]


def test_negative_price_takes_group_median_and_zero_stays(spark):
    df = sales_rows(spark, [(0, 1, 7, p, 1.0) for p in (-1.0, 0.0, 10.0, 20.0)] + [(0, 1, 8, -5.0, 1.0)])
    out = {(r.item_id, r.item_cnt_day, r.item_price) for r in cleaning.impute_by_group(df).collect()}
    prices = sorted(p for (i, _, p) in out if i == 7)
    assert prices == [0.0, 10.0, 15.0, 20.0]
    assert (8, 1.0, None) in out


def test_fixed_donor_without_donor_rows_gives_null(spark):
    df = sales_rows(spark, [(0, 1, 7, -1.0, 1.0), (0, 1, 7, 5.0, 1.0)])
    prices = sorted((r.item_price is None, r.item_price) for r in cleaning.clean_sales(df).collect())
    assert prices[-1] == (True, None)


def test_returns_cancel_within_a_month(spark):
    df = sales_rows(spark, [(3, 1, 1, 5.0, 2.0), (3, 1, 1, 5.0, -2.0)])
    rows = aggregates.monthly_totals(df).collect()
    assert len(rows) == 1 and rows[0].item_cnt_month == 0.0


def test_stale_items(spark):
    df = sales_rows(
        spark,
        [(20, 1, 1, 5.0, 1.0), (21, 1, 2, 5.0, 1.0), (25, 1, 3, 5.0, 1.0), (30, 1, 3, 5.0, -1.0)],
    )
    stale = sorted(r.item_id for r in aggregates.stale_items(df).collect())
    assert stale == [1, 3]


def test_box_stats_example(spark):
    df = spark.createDataFrame([("s", "c", float(v)) for v in (1, 2, 4, 10)], "stage string, column_name string, value double")
    row = profiling.box_stats(df).collect()[0]
    assert (row.q1, row.median, row.q3) == (1.75, 3.0, 5.5)
    assert (row.lower_whisker, row.upper_whisker, row.outlier_count) == (1.0, 10.0, 0)


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    hot = rng.integers(0, 50, 3000).astype(float)
    cold = rng.normal(size=7)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"], buckets=8).collect()}
    for g, vals in (("hot", hot), ("cold", cold)):
        assert got[g] == pytest.approx(tuple(np.quantile(vals, [0.1, 0.5, 0.9])), rel=1e-12)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    corr = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_long(df, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None and corr[("b", "b")] is None and corr[("a", "a")] == 1.0


def test_coverage_classes(spark):
    sales = sales_rows(spark, [(0, 1, 1, 5.0, 1.0)])
    reqs = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 1, 2)], "ID long, shop_id long, item_id long")
    got = {r.ID: r.coverage for r in coverage.classify_coverage(reqs, sales).collect()}
    assert got == {1: "pair_seen", 2: "item_only", 3: "no_data"}


@pytest.mark.parametrize(
    "name,clean,city,kind",
    [
        ('!Якутск ТЦ "Север-2", 56', "якутск тц север", "якутск", "тц"),
        ("Старый Оскол МТРЦ", "старый оскол мтрц", "старый", "мтрц"),
        ("Воткинск", "воткинск", "воткинск", "тк"),
        ("  Шаров ТК \"Янтарь\"\t", "шаров тк янтарь", "шаров", "тк"),
    ],
)
def test_shop_name_parts(spark, name, clean, city, kind):
    df = spark.createDataFrame([(name,)], "n string").select(normalize_name(F.col("n")).alias("c"))
    row = df.select("c", first_token(F.col("c")).alias("city"), classify_keyword(F.col("c"), SHOP_TYPE_KEYWORDS).alias("t")).first()
    assert (row.c, row.city, row.t) == (clean, city, kind)


def test_category_split_and_repairs(spark):
    cats = spark.createDataFrame(
        [(1, "Кино - Sci-Fi"), (2, "Услуги"), (3, "Подарки - "), (26, "Игры PC - Диски")],
        "item_category_id int, item_category_name string",
    )
    eff = {r.item_category_id: (r.type, r.subtype) for r in encoding.category_hierarchy(cats).collect()}
    assert eff == {1: ("Кино", "Sci"), 2: ("Услуги", "Услуги"), 3: ("Подарки", ""), 26: ("Игры PC", "Диски")}
    full = {r.item_category_id: (r.type, r.subtype) for r in encoding.category_hierarchy(cats, ALL_CATEGORY_REPAIRS).collect()}
    assert full[26] == ("Игры", "PC")


def test_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([(v,) for v in ["тц", "NO_DATA", "трк", "мтрц", "тк", "трц"]], "t string")
    got = {r.t: r.code for r in encoding.label_encode(df, "t", "code").collect()}
    assert got == {"тц": 5, "NO_DATA": 0, "трк": 3, "мтрц": 1, "тк": 2, "трц": 4}


def test_contiguous_folds(spark):
    df = spark.range(12).select(F.col("id").alias("k")).repartition(5)
    folds = assign_folds(df, ["k"], 5).orderBy("k").collect()
    assert [r.fold for r in folds] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_blend_example(spark):
    row = spark.range(1).select(blend(F.lit(10.0), F.lit(20.0)).alias("b")).first()
    assert row.b == pytest.approx(10.6)


def test_broadcast_only_below_the_proven_size(spark):
    from salescast.operators.joins import sized_broadcast

    small_side = spark.range(5)
    assert sized_broadcast(small_side, max_rows=1) is small_side
    hinted = sized_broadcast(small_side, max_rows=10)
    assert hinted is not small_side
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100)
        plan_hinted = big.join(hinted, "id")._jdf.queryExecution().executedPlan().toString()
        plan_plain = big.join(sized_broadcast(small_side, max_rows=1), "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan_hinted
    assert "BroadcastHashJoin" not in plan_plain
