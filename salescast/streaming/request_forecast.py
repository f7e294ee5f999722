"""Forecasts for requests as they arrive, from a model that is fitted and stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.features import request_features
from salescast.plans.boosted_models import request_scoring
from salescast.plans.preparation import data_key, prepare
from salescast.session import output_path
from salescast.sources.tables import REQUESTS, SCHEMAS, table_path
from salescast.streaming.sales_streams import MAX_FILES_CONF, AppendLog, run_to_end, stream_source

COLUMNS = ["ID", "shop_id", "item_id", "item_cnt_month"]


def streaming_request_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast for every request that has arrived, new ones included.

    The row-bagged boosted trees are fitted and stored before any request is read; later runs
    only read them, unless the sales have changed. Requests are scored one by one, so neither
    their order nor the batch they come in matters. Each batch writes one folder, which a replay
    after a stop writes anew, so that no request is lost or repeated.
    """
    p = prepare(spark, data_dir)
    score = request_scoring(spark, p, data_dir)
    reader = spark.readStream.schema(SCHEMAS[REQUESTS])
    if files := spark.conf.get(MAX_FILES_CONF, None):
        reader = reader.option("maxFilesPerTrigger", int(files))
    arriving = reader.parquet(stream_source(table_path(data_dir, REQUESTS)))
    scored = request_features(arriving, p.shops, p.items).withColumn("item_cnt_month", score)
    base = output_path(spark, "streams", data_key(data_dir), "request_forecast")
    sink = AppendLog(f"{base}/table", ["ID"])
    run_to_end(scored.select(*COLUMNS), sink, f"{base}/checkpoint", mode="append")
    found = sink.read(spark, COLUMNS)
    return found.select(*[found[c].cast("double" if c == "item_cnt_month" else "long") for c in COLUMNS])
