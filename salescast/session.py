"""Session helpers: the shared work folder and a local session for tests and the CLI.

Intermediate tables, checkpoints and published forecasts go under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that setting must point at shared storage;
only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Set to "true" to ignore stored progress of resumable fits and start them over.
REFIT_CONF = "salescast.refit"


def refit_requested(spark: SparkSession) -> bool:
    return str(spark.conf.get(REFIT_CONF, "false")).lower() == "true"


def workspace_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and outputs, creating one only in local mode.

    The configured ``spark.checkpoint.dir`` itself is used (not the per-application
    folder Spark creates inside it), so a rerun after a stop finds the stored progress of
    resumable fits.
    """
    sc = spark.sparkContext
    named = spark.conf.get(CHECKPOINT_CONF, None)
    if not sc.getCheckpointDir():
        if not named and not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to every executor"
            )
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="salescast-"))
    return (named or sc.getCheckpointDir()).rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace folder for a job's written output."""
    return "/".join([workspace_dir(spark), "salescast-output", *parts])


def local_session(app: str = "salescast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("SALESCAST_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the workspace for one run's intermediate table."""
    import uuid

    return output_path(spark, "runs", uuid.uuid4().hex[:12], *parts)


def store_table(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet (replacing earlier output) and return it read back.

    Later stages then read the stored table instead of recomputing its lineage.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def run_together(*jobs: Callable[[], object]) -> list:
    """Run independent jobs at the same time, so that small ones share the cluster; results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(job)) for job in jobs]]


def rows_digest(rows: DataFrame) -> list[str]:
    """Row count and hash sum of a table: equal for equal rows in any order, else different.

    Doubles are rounded first, because sums taken in another order differ in their last digits.
    """
    columns = [F.round(c, 6) if kind in ("double", "float") else F.col(c) for c, kind in rows.dtypes]
    return [str(x) for x in rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()]
