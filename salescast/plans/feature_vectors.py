"""Sparse feature vectors in name order: numbers as they are, and one indicator for every text.

The names and their positions form a dictionary that is stored with the vectors, so that later
requests get vectors of the same meaning. A vector is stored as its size, the positions that
aren't 0, and their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators import cleaning, encoding
from salescast.operators.aggregates import KEY, MONTH, monthly_totals
from salescast.operators.features import FORECAST_MONTH, LABEL
from salescast.operators.joins import sized_broadcast
from salescast.plans.preparation import data_key
from salescast.session import output_path, run_path, store_table
from salescast.sources.tables import Tables

#: Dimensions by their key, a number that is a feature itself, with the texts they add.
TEXTS = {"shop_id": ["shop_city", "shop_type"], "item_id": ["type", "subtype"]}
VECTOR = ["size", "positions", "weights"]


def _named(texts: list[str]) -> Column:
    """The names of a row's indicators."""
    return F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in texts]))


def feature_names(rows: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``name`` and ``position`` of every feature of ``rows``, in code-point order from 0.

    There is one name for every distinct text, so the dictionary doesn't grow with the rows.
    """
    texts = [
        dimensions[key].join(rows.select(key).distinct(), key, "left_semi").select(F.explode(_named(TEXTS[key])).alias("name"))
        for key in TEXTS
    ]
    numbers = rows.sparkSession.createDataFrame([(key,) for key in TEXTS], "name string")
    names = reduce(DataFrame.unionByName, texts, numbers).distinct()
    return names.select("name", (F.row_number().over(Window.orderBy("name")) - 1).alias("position"))


def with_vectors(rows: DataFrame, names: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``rows`` (with the keys of ``dimensions``) with their vectors; unknown and NULL texts set no indicator.

    Each shop's and each item's part of the vectors is worked out once.
    """
    positions = {r["name"]: r["position"] for r in names.where(F.col("name").isin(list(TEXTS))).collect()}
    entries = []
    for key, dimension in dimensions.items():
        named = dimension.select(F.col(key), F.explode(_named(TEXTS[key])).alias("name")).join(F.broadcast(names), "name")
        part = named.groupBy(key).agg(F.collect_list(F.struct("position", F.lit(1.0).alias("weight"))).alias(f"{key}_part"))
        rows = rows.join(sized_broadcast(part), key, "left")
        number = F.struct(F.lit(positions[key]).alias("position"), F.col(key).cast("double").alias("weight"))
        entries += [F.coalesce(f"{key}_part", F.array().cast(part.schema[f"{key}_part"].dataType)), F.array(number)]
    vector = F.array_sort(F.filter(F.concat(*entries), lambda e: e["weight"] != 0))
    rows = rows.withColumn("vector", vector).drop(*[f"{key}_part" for key in dimensions])
    size = F.lit(names.count()).alias("size")
    return rows.select("*", size, F.col("vector.position").alias("positions"), F.col("vector.weight").alias("weights")).drop("vector")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of all monthly totals and, for the month to forecast, of all requested pairs (stored)."""
    t = Tables(spark, data_dir)
    totals = monthly_totals(cleaning.clean_sales(t.stored_sales))
    training = store_table(totals.select(*KEY, LABEL), run_path(spark, "monthly_totals"))
    dimensions = {"shop_id": encoding.encode_shops(t.shops), "item_id": encoding.encode_items(t.items, t.categories)}
    folder = output_path(spark, "feature_vectors", data_key(data_dir))
    names = store_table(feature_names(training, dimensions), f"{folder}/names")
    wanted = t.requests.select(F.lit(FORECAST_MONTH).alias(MONTH), "shop_id", "item_id", F.lit(None).cast("double").alias(LABEL))
    rows = with_vectors(training.unionByName(wanted.distinct()), names, dimensions)
    return store_table(rows.select(*KEY, LABEL, *VECTOR), f"{folder}/vectors")
