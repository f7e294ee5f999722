"""Tables that streams keep: snapshots, the batches after them, and stops in between."""

from __future__ import annotations

import pytest

from salescast.session import run_path
from salescast.streaming.sales_streams import COMPACT_AFTER, AppendLog, UpsertLog


def write(spark, path, kind, batches):
    """Each batch sets key ``b % 7`` to ``b``; a new object each time, as in a run of its own."""
    for b in batches:
        log = kind(path, ["k"])
        log.write_batch(spark.createDataFrame([(b % 7, float(b))], "k long, v double"), b)
        log.compact(spark)


def rows(spark, log):
    return sorted((r.k, r.v) for r in log.read(spark, ["k", "v"]).collect())


@pytest.mark.parametrize("kind", [UpsertLog, AppendLog])
def test_reading_takes_few_files_after_many_batches(spark, kind):
    path = run_path(spark, "log")
    assert rows(spark, kind(path, ["k"])) == []
    write(spark, path, kind, range(3 * COMPACT_AFTER + 4))
    every = [(b % 7, float(b)) for b in range(3 * COMPACT_AFTER + 4)]
    log = kind(path, ["k"])
    assert rows(spark, log) == sorted(dict(every).items() if kind is UpsertLog else every)
    after = spark.read.parquet(f"{path}/_after/{log.snapshot(spark)}")
    assert after.select("batch").distinct().count() == 4


def test_a_stop_while_compacting_loses_nothing(spark, monkeypatch):
    path = run_path(spark, "log")
    write(spark, path, UpsertLog, range(COMPACT_AFTER - 1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(UpsertLog, "_use", stop)
        with pytest.raises(KeyboardInterrupt):
            write(spark, path, UpsertLog, [COMPACT_AFTER - 1])
    expected = sorted({b % 7: float(b) for b in range(COMPACT_AFTER)}.items())
    assert rows(spark, UpsertLog(path, ["k"])) == expected
    UpsertLog(path, ["k"]).compact(spark)
    log = UpsertLog(path, ["k"])
    assert log.snapshot(spark) and rows(spark, log) == expected
