"""Forecast-request coverage: how much sales history stands behind each request.

Classes: 'pair_seen' (a complete cleaned row for the exact shop and item), 'no_data' (the
item never appears in cleaned sales) and 'item_only' (everything else). Sales are reduced
to distinct keys map-side before they meet the requests, so a request never joins to all
of its history just to test that it exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.joins import flag_membership, sized_broadcast, spread_join

PAIR_SEEN = "pair_seen"
ITEM_ONLY = "item_only"
NO_DATA = "no_data"
COVERAGE_CLASSES = [PAIR_SEEN, ITEM_ONLY, NO_DATA]
PAIR = ["shop_id", "item_id"]


def complete(df: DataFrame):
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def classify_coverage(requests: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """ID, shop_id, item_id, coverage for every request."""
    seen_pairs = clean_sales.where(complete(clean_sales)).select(*PAIR)
    flagged = flag_membership(requests.select("ID", *PAIR), seen_pairs, PAIR, "_pair")
    flagged = flag_membership(flagged, clean_sales.select("item_id"), ["item_id"], "_item")
    cov = (
        F.when(F.col("_pair"), F.lit(PAIR_SEEN))
        .when(~F.col("_item"), F.lit(NO_DATA))
        .otherwise(F.lit(ITEM_ONLY))
    )
    return flagged.select("ID", *PAIR, cov.alias("coverage"))


def coverage_counts(coverage: DataFrame) -> DataFrame:
    """Requests per class; every class present, with 0 when empty."""
    spark = coverage.sparkSession
    classes = spark.createDataFrame([(c,) for c in COVERAGE_CLASSES], "coverage string")
    counts = coverage.groupBy("coverage").agg(F.count(F.lit(1)).alias("requests"))
    return classes.join(counts, "coverage", "left").select(
        "coverage", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )


def history_join(requests: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Each request with every matching cleaned sales row; one NULL row when none match.

    Sales of pairs that nobody asks for go before the shuffle, where the pairs asked for are few
    enough to broadcast; the lines of a hot pair are dealt to many tasks.
    """
    req = requests.select("ID", *PAIR)
    lines = clean_sales.select(*PAIR, "date", "date_block_num", "item_price", "item_cnt_day")
    wanted = lines.join(sized_broadcast(req.select(*PAIR).distinct()), PAIR, "left_semi")
    found = spread_join(req, wanted, PAIR, "left")
    return found.select("ID", *PAIR, "date", "date_block_num", "item_price", "item_cnt_day")


def readiness(coverage: DataFrame, stale: DataFrame, request_features: DataFrame, features: list[str]) -> DataFrame:
    """Coverage class, stale flag and feature completeness per request."""
    stale_flag = flag_membership(coverage, stale, ["item_id"], "stale")
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull()
    feats = request_features.select("ID", ok.alias("has_features"))
    return stale_flag.join(feats, "ID", "left").select(
        "ID", *PAIR, "coverage", "stale", F.coalesce(F.col("has_features"), F.lit(False)).alias("has_features")
    )
