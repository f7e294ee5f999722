"""Table profiles, outlier lists, box statistics and correlations.

Every report is one or two aggregations over the table; per-column results are produced
in wide form in a single pass and then unpivoted into long rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.quantiles import quantiles_from_ranks, rank_stored_histogram, value_histogram
from salescast.operators.summaries import monthly_summaries
from salescast.session import workspace_dir

FLOAT_TYPES = (T.FloatType, T.DoubleType)


def present(df: DataFrame, name: str):
    """True when the column holds a value: not NULL and, for floats, not NaN."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, non_null_count, null_count, row_count), one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(present(df, c)).alias(f"_p{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    types = dict(df.dtypes)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_p{i}").alias("non_null_count"),
                F.lit(i).alias("position"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    long = wide.select(F.col("_rows").alias("row_count"), F.inline(rows))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("non_null_count").cast("long").alias("non_null_count"),
        (F.col("row_count") - F.col("non_null_count")).cast("long").alias("null_count"),
        F.col("row_count").cast("long").alias("row_count"),
        "position",
    )


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count"
    )


def distinct_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL counts of several columns, one row per column."""
    parts = [
        df.select(c).where(F.col(c).isNotNull()).distinct().agg(
            F.count(F.lit(1)).cast("long").alias("distinct_count")
        ).select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "distinct_count")
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_by(df: DataFrame, by: str, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """Per group, HyperLogLog++ estimates of distinct values (bounded memory per group)."""
    return df.groupBy(by).agg(
        *[F.approx_count_distinct(c, rsd).cast("long").alias(name) for name, c in cols.items()]
    )


def outlier_values(df: DataFrame, bounds: dict[str, float]) -> DataFrame:
    """(column_name, value): each distinct value strictly above its column's bound."""
    parts = [
        df.select(F.col(c).cast("double").alias("value"))
        .where(F.col("value") > F.lit(b))
        .where(~F.isnan("value"))
        .distinct()
        .select(F.lit(c).alias("column_name"), "value")
        for c, b in bounds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first n rows under an explicit order (NULLs first), numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n with a final merge, so no task
    sorts the whole table.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def long_values(df: DataFrame, cols: Sequence[str], stages: Mapping[str, Column | None]) -> DataFrame:
    """(stage, column_name, value) for each listed column of each row, once for every stage whose condition holds.

    A stage without a condition takes all rows. All stages come from one pass over ``df``.
    """
    entries = []
    for stage, kept in stages.items():
        for c in cols:
            entry = F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            entries.append(entry if kept is None else F.when(kept, entry))
    return df.select(F.explode(F.array(*entries)).alias("_kv")).where("_kv IS NOT NULL").select("_kv.*")


def box_stats_from_quartiles(hist: DataFrame, quartiles: DataFrame, by: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Whiskers and outlier counts from value counts and given quartiles per group.

    Both inputs are per-group tables (the histogram holds distinct values only), so the
    join never touches raw rows.
    """
    by = list(by)
    q = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - F.lit(whis) * F.col("_iqr")).withColumn(
        "_hi", F.col("q3") + F.lit(whis) * F.col("_iqr")
    )
    joined = hist.join(q.select(*by, "_lo", "_hi"), by)
    v = F.col("value")
    w = joined.groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_cnt"))), F.lit(0))
        .cast("long")
        .alias("outlier_count"),
    )
    return quartiles.join(w, by, "left").select(
        *by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"
    )


def box_stats(long: DataFrame, by: Sequence[str] = ("stage", "column_name")) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per group.

    The rows are read once, into a stored count of each distinct value; all else comes from that.
    """
    by = list(by)
    probs, names = [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    workspace_dir(long.sparkSession)
    hist = value_histogram(long, "value", by).checkpoint()
    quartiles = quantiles_from_ranks(rank_stored_histogram(hist, "value", by), "value", probs, names, by)
    return box_stats_from_quartiles(hist, quartiles.drop("n"), by)


#: Size of a quantile sketch: ranks are off by less than half a percent of the values.
QUANTILE_SKETCH = 800
BOX = "stage string, column_name string, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outlier_count long"


def approx_box_stats(lines: DataFrame, columns: Sequence[str], kept: Column, path: str, whis: float = 1.5) -> DataFrame:
    """Box statistics of ``columns`` over all lines (``raw``) and over the ``kept`` ones (``filtered``).

    Quartiles come from quantile sketches per month, stored at ``path``, which merge into those of any
    period. Given them, one pass over the lines finds the whiskers and counts the outliers exactly;
    nothing is grouped by value.
    """
    kept = F.coalesce(kept, F.lit(False))
    parts = {f"{part}_{c}": F.when(kept if part == "kept" else ~kept, F.col(c).cast("double")) for c in columns for part in ("kept", "other")}
    months = monthly_summaries(lines, path, {name: F.kll_sketch_agg_double(x, QUANTILE_SKETCH) for name, x in parts.items()})
    stages = {"raw": ("kept", "other"), "filtered": ("kept",)}
    boxes = [(stage, c) for stage in stages for c in columns]
    shares = F.array(*map(F.lit, (0.25, 0.5, 0.75)))
    sketches = months.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("name"), F.col(f"{part}_{c}").alias("sketch"))
        for stage, c in boxes for part in stages[stage]
    ])).alias("s")).select("s.*").where(F.kll_sketch_get_n_double("sketch") > 0)
    merged = sketches.groupBy("stage", "name").agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH).alias("sketch"))
    quartiles = {(r[0], r[1]): r[2] for r in merged.select("stage", "name", F.kll_sketch_get_quantile_double("sketch", shares)).collect()}
    aggregates = []
    for stage, c in quartiles:
        q1, _, q3 = quartiles[stage, c]
        low, high = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)
        v = F.when(kept | F.lit(stage == "raw"), F.col(c).cast("double"))
        aggregates += [F.min(F.when(v >= low, v)), F.max(F.when(v <= high, v)), F.count_if((v < low) | (v > high))]
    found = list(lines.agg(*aggregates).first()) if aggregates else []
    rows = [(*box, *q, *found[3 * i : 3 * i + 3]) for i, (box, q) in enumerate(quartiles.items())]
    return lines.sparkSession.createDataFrame(rows, BOX)


# At most this many distinct missing-value patterns are merged on the driver; beyond it
# the correlations are computed with per-pair masks instead.
MAX_NULL_PATTERNS = 4096


def _pairs(cols: Sequence[str], pairs: Sequence[tuple[str, str]] | None) -> list[tuple[str, str]]:
    cols = list(cols)
    return list(pairs) if pairs is not None else [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


def _clamped(r: float | None, diagonal: bool) -> float | None:
    if r is None or math.isnan(r):
        return None
    return 1.0 if diagonal else max(-1.0, min(1.0, r))


def correlation_long(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """(col_a, col_b, corr): Pearson correlation over rows where both values are present.

    NULL (never an error) with fewer than two such rows or a constant column; values are
    clamped to [-1, 1] and the diagonal is exactly 1 when defined.

    Rows are grouped by which of the columns are present (a small bit pattern), and one
    aggregation gives each pattern's count, means, minima, maxima and population
    covariances (numerically stable merges, combined map-side). A pair's correlation
    merges the patterns in which both of its columns are present. Only the patterns reach
    the driver - at most 2^k rows for k columns, checked against a limit - never data rows.
    """
    cols = list(dict.fromkeys(cols))
    pairs = _pairs(cols, pairs)
    needed = sorted({c for p in pairs for c in p}, key=cols.index)
    idx = {c: i for i, c in enumerate(needed)}
    pattern = F.lit(0)
    for c, i in idx.items():
        pattern = pattern + F.when(present(df, c), F.lit(1 << i)).otherwise(F.lit(0))
    values = {c: F.when(present(df, c), F.col(c).cast("double")) for c in needed}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c, i in idx.items():
        aggs += [F.avg(values[c]).alias(f"_m{i}"), F.min(values[c]).alias(f"_lo{i}"), F.max(values[c]).alias(f"_hi{i}")]
    cov_keys = sorted({tuple(sorted((idx[a], idx[b]))) for a, b in pairs} | {(i, i) for i in idx.values()})
    aggs += [F.covar_pop(values[needed[i]], values[needed[j]]).alias(f"_c{i}_{j}") for i, j in cov_keys]
    groups = df.groupBy(pattern.alias("_pattern")).agg(*aggs).limit(MAX_NULL_PATTERNS + 1).collect()
    if len(groups) > MAX_NULL_PATTERNS:
        return _correlation_masked(df, cols, pairs)

    def merged(i: int, j: int):
        bits = (1 << i) | (1 << j)
        rows = [g for g in groups if g["_pattern"] & bits == bits]
        n = float(sum(g["_n"] for g in rows))
        if n < 2:
            return None
        lo_i, hi_i = min(g[f"_lo{i}"] for g in rows), max(g[f"_hi{i}"] for g in rows)
        lo_j, hi_j = min(g[f"_lo{j}"] for g in rows), max(g[f"_hi{j}"] for g in rows)
        if lo_i == hi_i or lo_j == hi_j:
            return None
        mi = sum(g["_n"] * g[f"_m{i}"] for g in rows) / n
        mj = sum(g["_n"] * g[f"_m{j}"] for g in rows) / n

        def co(a: int, b: int, ma: float, mb: float) -> float:
            key = f"_c{min(a, b)}_{max(a, b)}"
            return sum(g["_n"] * (g[key] + (g[f"_m{a}"] - ma) * (g[f"_m{b}"] - mb)) for g in rows) / n

        cij, cii, cjj = co(i, j, mi, mj), co(i, i, mi, mi), co(j, j, mj, mj)
        if cii <= 0 or cjj <= 0:
            return None
        return cij / math.sqrt(cii * cjj)

    out = []
    for a, b in pairs:
        r = _clamped(merged(idx[a], idx[b]), a == b)
        out.append((a, b, r))
        if a != b:
            out.append((b, a, r))
    return df.sparkSession.createDataFrame(out, CORRELATION_SCHEMA)


CORRELATION_SCHEMA = T.StructType(
    [
        T.StructField("col_a", T.StringType()),
        T.StructField("col_b", T.StringType()),
        T.StructField("corr", T.DoubleType()),
    ]
)


def _correlation_masked(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """The same correlations with one masked aggregate per pair, for many null patterns."""
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = present(df, a) & present(df, b)
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        cov = F.covar_samp(xa, xb)
        denom = F.stddev_samp(xa) * F.stddev_samp(xb)
        r = F.try_divide(cov, denom)
        r = F.when(r.isNull() | F.isnan(r), F.lit(None)).otherwise(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        )
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        aggs.append(r.alias(f"_r{k}"))
    wide = df.agg(*aggs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{k}").alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_r{k}").alias("corr")))
    return wide.select(F.inline(F.array(*entries)))
