"""Join helpers: size-checked broadcast, membership flags and joins with heavy keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast to the fact side.
DEFAULT_BROADCAST_ROWS = 2_000_000
# A key is heavy when it holds more than this share of a table, and more rows than one task should join.
HEAVY_SHARE, HEAVY_ROWS = 0.001, 100_000
# Tasks that the rows of a heavy key are dealt to.
SPREAD_PARTS = 64


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner (with adaptive execution) falls
    back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def heavy_keys(df: DataFrame, keys: Sequence[str], share: float = HEAVY_SHARE, least: int = HEAVY_ROWS) -> DataFrame:
    """Keys that hold more than ``share`` of the rows of ``df``, and over ``least`` rows.

    There are fewer than ``1 / share`` of them, whatever the size of ``df``.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")).select("n").scalar()
    return counts.where((F.col("_rows") > total * share) & (F.col("_rows") > least)).select(*keys)


def spread_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    share: float = HEAVY_SHARE,
    least: int = HEAVY_ROWS,
) -> DataFrame:
    """Join ``df`` with a large table in which a few keys may hold most of the rows.

    The rows of such a heavy key are dealt to ``SPREAD_PARTS`` tasks by a hash of all their
    columns, so that a repeated task deals them alike, and the key's rows of ``df`` are copied
    to each. All other keys are joined as usual. ``how`` is "inner", or "left" to keep the rows
    of ``df`` that match nothing.
    """
    keys = list(keys)
    heavy = F.broadcast(heavy_keys(facts, keys, share, least).withColumn("_heavy", F.lit(True)))
    part = F.when(F.col("_heavy"), F.pmod(F.xxhash64(*facts.columns), F.lit(SPREAD_PARTS)).cast("int")).otherwise(0)
    dealt = facts.join(heavy, keys, "left").withColumn("_part", part).drop("_heavy").withColumn("_met", F.lit(True))
    parts = F.when(F.col("_heavy"), F.sequence(F.lit(0), F.lit(SPREAD_PARTS - 1))).otherwise(F.array(F.lit(0)))
    copied = df.join(heavy, keys, "left").withColumn("_part", F.explode(parts))
    joined = copied.join(dealt, [*keys, "_part"], how)
    # A heavy key has matches, so a copy that met none of them is no row of the result.
    return joined.where(F.col("_heavy").isNull() | F.col("_met").isNotNull()).drop("_heavy", "_part", "_met")


def flag_membership(
    df: DataFrame, other: DataFrame, keys: Sequence[str], out: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add a boolean ``out``: does the row's key occur in ``other``?

    ``other`` (typically the large fact table) is first reduced to the keys that ``df``
    asks about, by a semi join against ``df``'s distinct keys (broadcast when a count shows
    them small, so the large side is filtered without a shuffle), and only then made
    distinct. The final join cannot fan out.
    """
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    wanted = sized_broadcast(df.select(*keys).where(present).distinct(), max_broadcast_rows)
    marks = (
        other.select(*keys)
        .join(wanted, keys, "left_semi")
        .distinct()
        .withColumn(out, F.lit(True))
    )
    return df.join(marks, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
