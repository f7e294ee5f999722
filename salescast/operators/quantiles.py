"""Exact and approximate quantiles that stay distributed under skew.

Exact quantiles (linear interpolation at position p * (n - 1), as NumPy and pandas
compute them) are taken from a value histogram instead of from raw rows:

1. ``(group, value) -> count`` with map-side combining, so a hot group shrinks to its
   distinct values before any shuffle;
2. the values are cut into range buckets from approximate cut points, so even one huge
   group is ranked by many tasks;
3. bucket totals give each bucket its starting rank inside its group (a tiny table),
   and a running sum inside each (group, bucket) gives every distinct value its rank
   interval;
4. one conditional aggregate picks the values at the two ranks around each position.

No step gathers a whole group, or the whole table, into one task or the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
# Rank error of the bucket cut points: it only affects how evenly buckets split the work,
# never the quantiles themselves.
CUT_ERROR = 0.05


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, _cnt): how often each non-NULL value occurs per group."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def _range_cuts(df: DataFrame, value: str, buckets: int) -> list[float]:
    """Strictly increasing cut points splitting the values into about ``buckets`` ranges."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.where(F.col(value).isNotNull()).approxQuantile(value, probs, CUT_ERROR)
    return sorted({float(c) for c in cuts if c is not None and math.isfinite(c)})


def _bucket_of(v, cuts: list[float]):
    """Index of the value range holding ``v``: how many cut points are <= v."""
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(c) for c in cuts])
    return F.size(F.filter(arr, lambda c: c <= v))


def ranked_histogram(
    df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Histogram rows with their 0-based rank interval [_first, _end) and group size _n."""
    return rank_values(value_histogram(df, value, by), value, _range_cuts(df, value, buckets), by)


def rank_stored_histogram(
    hist: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """As :func:`ranked_histogram`, from a value histogram that is stored and so cheap to read twice."""
    return rank_values(hist, value, _range_cuts(hist, value, buckets), by)


def rank_values(hist: DataFrame, value: str, cuts: list[float], by: Sequence[str]) -> DataFrame:
    """Rank intervals of a value histogram, worked out range by range between the cut points."""
    by = list(by)
    hist = hist.withColumn("_bucket", _bucket_of(F.col(value).cast("double"), cuts))
    totals = hist.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_bcnt"))
    by_group = Window.partitionBy(*by) if by else Window.partitionBy()
    before = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_start"),
        F.sum("_bcnt").over(by_group).alias("_n"),
    )
    joined = hist.join(totals, [*by, "_bucket"])
    running = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.col("_start") + F.sum("_cnt").over(running)
    return joined.select(
        *by, value, "_cnt", "_n", (end - F.col("_cnt")).alias("_first"), end.alias("_end")
    )


def quantiles_from_ranks(
    ranked: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Per group: n and, for each p, the linearly interpolated quantile p."""
    aggs = [F.max("_n").alias("n")]
    pos_cols = []
    for p, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        hit_lo = (F.col("_first") <= lo) & (lo < F.col("_end"))
        hit_hi = (F.col("_first") <= hi) & (hi < F.col("_end"))
        aggs += [
            F.max(F.when(hit_lo, F.col(value))).cast("double").alias(f"_{name}_lo"),
            F.max(F.when(hit_hi, F.col(value))).cast("double").alias(f"_{name}_hi"),
        ]
        pos_cols.append((p, name))
    agg = ranked.groupBy(*by).agg(*aggs)
    out = [*by, F.col("n")]
    for p, name in pos_cols:
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*out)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (NULLs ignored, repeats counted)."""
    names = list(names or [f"q{i}" for i in range(len(probs))])
    ranked = ranked_histogram(df, value, by, buckets)
    return quantiles_from_ranks(ranked, value, probs, names, by)


def exact_median(
    df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    return exact_quantiles(df, value, [0.5], [name], by, buckets)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from a bounded-size sketch per group (rank error about n / accuracy)."""
    q = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        *by, "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)]
    )
