"""Monthly totals rebuilt one month at a time.

Each month is its own small job: read that month's lines (the month filter is pushed down
to the Parquet scan), total them, and overwrite only that month's partition of the stored
table (dynamic partition overwrite). Rerunning a month replaces its rows and never adds
to them. With every month a digest of its source lines is recorded, so a later run rebuilds
the months whose lines have changed since, late lines included, and those that a stop left out.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salescast.operators import cleaning
from salescast.operators.aggregates import KEY, MONTH, monthly_totals
from salescast.plans.preparation import data_key
from salescast.session import output_path
from salescast.sources.tables import Tables


class MonthlyTotalsTable:
    """The stored table of monthly totals, partitioned by month, with a record of done months."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _done_path(self) -> str:
        return f"{self.path}/_months_done"

    def _markers(self) -> dict[int, Row]:
        """For every finished month, whether it has rows (``filled``) and the ``digest`` of its source lines."""
        try:
            rows = self.spark.read.schema("month int, filled boolean, digest string").option("recursiveFileLookup", "true").json(self._done_path)
            return {r["month"]: r for r in rows.collect()}
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise

    def done_months(self) -> set[int]:
        return set(self._markers())

    def changed_months(self, digests: dict[int, str]) -> list[int]:
        """Months to rebuild: those with other source lines than when they were built, or none now."""
        built = {m: r["digest"] for m, r in self._markers().items()}
        return sorted(m for m in digests.keys() | built.keys() if built.get(m, "") != digests.get(m))

    def _mark_done(self, month: int, filled: bool, digest: str | None) -> None:
        doc = json.dumps({"month": month, "filled": filled, "digest": digest})
        self.spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self._done_path}/m{month}"
        )

    def build_month(self, sales: DataFrame, month: int, digest: str | None) -> None:
        """(Re)build one month's partition from that month's outlier-filtered lines.

        ``digest`` is of the lines as they were before, so lines that arrive meanwhile count as a change.
        """
        lines = cleaning.drop_outliers(sales.where(F.col(MONTH) == F.lit(month)))
        totals = monthly_totals(lines).select(*KEY, "item_cnt_month")
        (
            totals.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(f"{self.path}/data")
        )
        # Writing no rows replaces no partition, so an emptied month is left out by its marker.
        self._mark_done(month, not totals.isEmpty(), digest)

    def read(self) -> DataFrame:
        data = self.spark.read.parquet(f"{self.path}/data")
        empty = [m for m, r in self._markers().items() if r["filled"] is False]
        if empty:
            data = data.where(~F.col(MONTH).isin(empty))
        return data.select(
            F.col(MONTH).cast("int"), F.col("shop_id").cast("long"), F.col("item_id").cast("long"),
            F.col("item_cnt_month").cast("double"),
        )


def month_digests(sales: DataFrame) -> dict[int, str]:
    """A digest of each month's lines: equal for equal lines in any order. Only one row a month is collected."""
    lines = F.sum(F.xxhash64("shop_id", "item_id", "item_cnt_day", F.lit(0), "item_price").cast("decimal(38,0)"))
    found = sales.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(F.concat_ws(":", F.count("*"), lines).alias("digest"))
    return {r[MONTH]: r["digest"] for r in found.collect()}


def incremental_monthly_totals(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Build the monthly totals table month by month and return it.

    Without ``months``, only those are rebuilt whose lines have changed since an earlier run;
    months that are named are always rebuilt.
    """
    sales = Tables(spark, data_dir).sales
    table = MonthlyTotalsTable(spark, output_path(spark, "incremental", data_key(data_dir), "monthly_totals"))
    digests = month_digests(sales)
    for m in table.changed_months(digests) if months is None else months:
        table.build_month(sales, m, digests.get(m))
    return table.read()
