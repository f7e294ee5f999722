"""Ingest, publishing and ensemble-combination jobs over the prebuilt tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.ensemble import blend, vote
from salescast.plans.preparation import data_key, forecast_path
from salescast.session import output_path
from salescast.sources import ingest
from salescast.sources.publish import attach_predictions, publish
from salescast.sources.tables import LAG_COLUMNS, Tables

FORECAST_MONTH = 34


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales read with a declared schema, NaN prices as NULL, the day parsed,
    stored partitioned by month; rows failing the date checks are quarantined."""
    return ingest.ingest_sales(spark, data_dir, output_path(spark, "ingest", data_key(data_dir)))


def feature_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prebuilt feature table validated (unique keys, months, labels) and stored by month."""
    return ingest.load_feature_table(spark, data_dir, output_path(spark, "ingest", data_key(data_dir)))


def month_rows(ft: DataFrame, month: int = FORECAST_MONTH) -> DataFrame:
    """Feature-table rows of one month, one per (shop, item) (stored copies are identical)."""
    return ft.where(F.col("date_block_num") == month).dropDuplicates(["shop_id", "item_id"])


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a stand-in forecast (last month's value) for every template id, joined by id."""
    t = Tables(spark, data_dir)
    stand_in = month_rows(t.feature_table).select(
        "shop_id", "item_id", F.col("item_cnt_month_lag_1").cast("double").alias("prediction")
    )
    scored = t.requests.join(stand_in, ["shop_id", "item_id"], "left")
    return publish(attach_predictions(t.template, scored), forecast_path(spark, data_dir, "published"))


def vote_and_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voting (mean of five base predictions) and blending (0.94 vote + 0.06 stacking).

    The five lagged labels of the forecast month stand in for the base predictions and
    the one-month lag for the stacking prediction; missing values count as 0.
    """
    rows = month_rows(Tables(spark, data_dir).feature_table)
    preds = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in LAG_COLUMNS]
    voting = vote(preds)
    return rows.select(
        "shop_id",
        "item_id",
        voting.alias("voting"),
        blend(voting, preds[0]).alias("blending"),
    )


VOTE_AND_BLEND_SQL = """
WITH f AS (SELECT DISTINCT shop_id, item_id,
             coalesce(CAST(item_cnt_month_lag_1 AS DOUBLE), 0) AS l1,
             coalesce(CAST(item_cnt_month_lag_2 AS DOUBLE), 0) AS l2,
             coalesce(CAST(item_cnt_month_lag_3 AS DOUBLE), 0) AS l3,
             coalesce(CAST(item_cnt_month_lag_6 AS DOUBLE), 0) AS l6,
             coalesce(CAST(item_cnt_month_lag_12 AS DOUBLE), 0) AS l12
           FROM feature_table WHERE date_block_num = 34)
SELECT shop_id, item_id, (l1 + l2 + l3 + l6 + l12) / 5 AS voting,
       0.94 * ((l1 + l2 + l3 + l6 + l12) / 5) + 0.06 * l1 AS blending
FROM f
"""
