"""Structured Streaming versions of the monthly totals, stale items, outlier list and
request coverage, kept up to date as daily sales lines arrive (late lines included).

Every stream is a stateful aggregation whose changed rows are written per micro-batch by
an idempotent upsert sink: batch ``b`` writes exactly the folder ``batch=b`` (a replay after
a failure rewrites the same folder), and readers take each key's row from its latest
batch. With the stream's checkpoint in the shared workspace, a restart neither loses nor
double-counts lines. No watermark is used: a late line must still count in its own month,
so state is kept per key (its size is the number of keys, not of lines).
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import cleaning
from salescast.operators.aggregates import KEY, STALE_SINCE
from salescast.operators.coverage import ITEM_ONLY, NO_DATA, PAIR, PAIR_SEEN
from salescast.plans.preparation import data_key
from salescast.session import output_path
from salescast.sources.tables import SALES, SALES_SCHEMA, Tables, nan_to_null, table_path


def stream_source(path: str) -> str:
    """A file-stream source path for ``path``.

    A stream source must name a directory or a glob; a single stored file is named by a
    glob that matches exactly that file (its last character as a one-letter class).
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


# Session setting: at most this many new sales files per micro-batch (unset: all new files).
MAX_FILES_CONF = "salescast.stream.maxFilesPerTrigger"


def read_sales_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sales lines as a stream, with NaN read as NULL.

    The sales table may be one file or a folder that receives new files over time.
    """
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger is None and spark.conf.get(MAX_FILES_CONF, None):
        max_files_per_trigger = int(spark.conf.get(MAX_FILES_CONF))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_source(table_path(data_dir, SALES)))
    return raw.withColumn("item_price", nan_to_null(F.col("item_price"))).withColumn(
        "item_cnt_day", nan_to_null(F.col("item_cnt_day"))
    )


# Micro-batches after which the table of a stream is written anew as one snapshot.
COMPACT_AFTER = 10


def _check_missing(error: AnalysisException) -> None:
    """Pass over a log that has no batch yet; raise every other error."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


class UpsertLog:
    """A table of per-key rows, kept as a snapshot and one folder for each micro-batch after it.

    Once ``COMPACT_AFTER`` batches have gathered, the table as it then is becomes the next
    snapshot, and later batches go to a new folder. Reading takes as long after a thousand
    batches as after ten. A snapshot counts from the moment the manifest names it: a stop
    before that leaves the earlier snapshot and its batches in use.
    """

    def __init__(self, path: str, key: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)
        self._snapshot: str | None = None
        self._looked = False

    def snapshot(self, spark: SparkSession) -> str | None:
        """Name of the snapshot in use; there is none until the first batches are compacted."""
        if not self._looked:
            try:
                named = spark.read.schema("number int, name string").json(f"{self.path}/_manifest")
                self._snapshot = named.agg(F.max_by("name", "number")).first()[0]
            except AnalysisException as e:
                _check_missing(e)
            self._looked = True
        return self._snapshot

    def _batches(self, spark: SparkSession) -> str:
        name = self.snapshot(spark)
        return f"{self.path}/_after/{name}" if name else self.path

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self._batches(batch.sparkSession)}/batch={batch_id}")

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        """Rows of the snapshot and of the batches after it, with the ``batch`` that wrote them."""
        parts = []
        name = self.snapshot(spark)
        for path in ([f"{self.path}/_snapshots/{name}"] if name else []) + [self._batches(spark)]:
            try:
                parts.append(spark.read.parquet(path))
            except AnalysisException as e:
                _check_missing(e)
        return functools.reduce(DataFrame.unionByName, parts) if parts else None

    def _current(self, stored: DataFrame) -> DataFrame:
        """Each key's row from the latest batch that changed it."""
        values = [c for c in stored.columns if c not in self.key]
        latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
        return stored.groupBy(*self.key).agg(latest).select(*self.key, "_v.*")

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """The table as the batches so far have left it."""
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], ", ".join(f"{c} double" for c in columns))
        return self._current(stored.select(*columns, "batch")).select(*columns)

    def compact(self, spark: SparkSession) -> None:
        """Make the table the next snapshot if enough batches have gathered. Call it between runs of the stream."""
        try:
            batches = spark.read.parquet(self._batches(spark)).agg(F.count_distinct("batch"), F.max("batch")).first()
        except AnalysisException as e:
            _check_missing(e)
            return
        if batches[0] < COMPACT_AFTER:
            return
        name = f"{batches[1]}-{uuid.uuid4().hex[:8]}"
        self._current(self._stored(spark)).write.parquet(f"{self.path}/_snapshots/{name}")
        self._use(spark, batches[1], name)

    def _use(self, spark: SparkSession, number: int, name: str) -> None:
        row = spark.createDataFrame([(number, name)], "number int, name string")
        row.coalesce(1).write.mode("append").json(f"{self.path}/_manifest")
        self._snapshot = name


class AppendLog(UpsertLog):
    """Rows that are only ever added (each batch folder holds that batch's new rows)."""

    def _current(self, stored: DataFrame) -> DataFrame:
        return stored


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "streams", data_key(data_dir), name)


def run_to_end(stream: DataFrame, sink: UpsertLog, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop (the checkpoint records progress)."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sink.compact(stream.sparkSession)


def kept_lines(stream: DataFrame) -> DataFrame:
    return stream.where(cleaning.outlier_filter())


def streaming_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier-filtered monthly units per (month, shop, item), updated per micro-batch."""
    base = _stream_dir(spark, data_dir, "monthly_totals")
    sink = UpsertLog(f"{base}/table", KEY)
    totals = kept_lines(read_sales_stream(spark, data_dir)).groupBy(*KEY).agg(
        F.sum("item_cnt_day").alias("item_cnt_month")
    )
    run_to_end(totals, sink, f"{base}/checkpoint")
    out = sink.read(spark, [*KEY, "item_cnt_month"])
    return out.select(
        F.col("date_block_num").cast("int"), F.col("shop_id").cast("long"), F.col("item_id").cast("long"),
        F.col("item_cnt_month").cast("double"),
    )


def streaming_stale_items(spark: SparkSession, data_dir: str, since: int = STALE_SINCE) -> DataFrame:
    """Items whose net quantity from month ``since`` on is zero, kept per micro-batch."""
    base = _stream_dir(spark, data_dir, "stale_items")
    sink = UpsertLog(f"{base}/table", ["item_id"])
    recent = F.when(F.col("date_block_num") >= F.lit(since), F.col("item_cnt_day"))
    per_item = read_sales_stream(spark, data_dir).groupBy("item_id").agg(
        F.coalesce(F.sum(recent), F.lit(0.0)).alias("recent_units")
    )
    run_to_end(per_item, sink, f"{base}/checkpoint")
    state = sink.read(spark, ["item_id", "recent_units"])
    return state.where(F.col("recent_units") == 0).select(F.col("item_id").cast("long"))


def streaming_outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quantity and price outliers, each reported once as it first arrives."""
    base = _stream_dir(spark, data_dir, "outlier_values")
    sink = AppendLog(f"{base}/table", ["column_name", "value"])
    lines = read_sales_stream(spark, data_dir)
    qty = lines.where(F.col("item_cnt_day") > F.lit(cleaning.MAX_DAILY_QUANTITY)).select(
        F.lit("item_cnt_day").alias("column_name"), F.col("item_cnt_day").alias("value")
    )
    price = lines.where(F.col("item_price") > F.lit(cleaning.MAX_PRICE)).select(
        F.lit("item_price").alias("column_name"), F.col("item_price").alias("value")
    )
    distinct = qty.unionByName(price).dropDuplicates(["column_name", "value"])
    run_to_end(distinct, sink, f"{base}/checkpoint", mode="append")
    return sink.read(spark, ["column_name", "value"]).select(
        F.col("column_name").cast("string"), F.col("value").cast("double")
    ).distinct()


def streaming_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's history class from the stream of cleaned sales, kept per micro-batch.

    Per (shop, item) the state holds three flags over kept lines: a line with a
    non-negative price (complete after cleaning), a line with a negative price (complete
    only once the donor group has a positive price) and a donor-group line with a
    positive price. The classes follow from these flags and the static requests.
    """
    base = _stream_dir(spark, data_dir, "request_coverage")
    sink = UpsertLog(f"{base}/table", PAIR)
    kept = kept_lines(read_sales_stream(spark, data_dir))
    donor = F.lit(True)
    for k, v in cleaning.DONOR_GROUP.items():
        donor = donor & (F.col(k) == F.lit(v))
    complete_line = (F.col("item_price") >= 0) & F.col("date").isNotNull() & F.col("date_block_num").isNotNull()
    flags = kept.groupBy(*PAIR).agg(
        F.max(complete_line.cast("int")).alias("nonneg"),
        F.max((F.col("item_price") < 0).cast("int")).alias("negative"),
        F.max((donor & (F.col("item_price") > 0)).cast("int")).alias("donor"),
    )
    run_to_end(flags, sink, f"{base}/checkpoint")
    state = sink.read(spark, [*PAIR, "nonneg", "negative", "donor"])
    donor_known = state.agg(F.coalesce(F.max("donor"), F.lit(0)).alias("d")).select("d").scalar()
    seen = state.where((F.col("nonneg") == 1) | ((F.col("negative") == 1) & (donor_known == 1)))
    pairs = seen.select(*PAIR).withColumn("_pair", F.lit(True))
    items = state.select("item_id").distinct().withColumn("_item", F.lit(True))
    requests = Tables(spark, data_dir).requests
    joined = requests.join(pairs, PAIR, "left").join(items, "item_id", "left")
    cov = (
        F.when(F.col("_pair").isNotNull(), F.lit(PAIR_SEEN))
        .when(F.col("_item").isNull(), F.lit(NO_DATA))
        .otherwise(F.lit(ITEM_ONLY))
    )
    return joined.select("ID", "shop_id", "item_id", cov.alias("coverage"))
