"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random Gaussian directions and the projections cut into
steps; vectors that agree in all steps of a table share a bucket. The number of directions
and tables follows from the number of vectors, so that close pairs are missed with a fixed
small chance at any size. Equal vectors are compared once, buckets of any size are compared
block by block, and only counts and the links needed to join groups leave a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from salescast.llm.common import checkpointed, read_table
from salescast.llm.components import connected_components

MIN_COSINE = 0.98
#: Chance of missing a pair that lies right at the least cosine.
MISS = 0.001
#: Length of a step on a projection; unit vectors are at most two apart.
STEP = 2.0
#: Vectors of a bucket in one block; larger buckets are compared block by block.
BLOCK = 512
SEED = 20_240_501


def _collision(distance: float) -> float:
    """Chance that two points at a distance fall into the same step of a random projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(n: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Directions per table, so that unrelated vectors rarely meet, and the tables needed then."""
    near, far = _collision(math.sqrt(2 - 2 * min_cosine)), _collision(math.sqrt(2))
    directions = max(1, math.ceil(math.log(max(n, 2)) / -math.log(far)))
    return directions, math.ceil(math.log(MISS) / math.log1p(-(near**directions)))


def _unit(vectors: list) -> np.ndarray:
    v = np.array(vectors, np.float64)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _buckets(vector: Column, label: Column, directions: int, tables: int) -> Column:
    """A bucket number per table; vectors of different lengths or labels never share one."""

    @F.arrow_udf(ArrayType(LongType()))
    def of(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        found = np.zeros((len(vectors), tables), np.int64)
        sizes = np.array([len(v) for v in vectors])
        label = labels.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            random = np.random.default_rng([SEED, size])
            planes = random.standard_normal((size, tables * directions))
            shift = random.uniform(0, STEP, tables * directions)
            mix = random.integers(1, 1 << 63, (tables, directions + 2), np.uint64) | np.uint64(1)
            steps = np.floor((_unit(vectors.take(pa.array(rows)).to_pylist()) @ planes + shift) / STEP)
            steps = steps.astype(np.int64).view(np.uint64).reshape(len(rows), tables, directions)
            keys = (steps * mix[:, :-2]).sum(2) + label[rows, None] * mix[:, -2] + mix[:, -1]
            found[rows] = (keys ^ (keys >> np.uint64(29))).view(np.int64)
        return pa.array(found.tolist(), pa.list_(pa.int64()))

    return of(vector, label)


def _compare(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, table: int, min_cosine: float):
    """Links between two blocks that no earlier table has: per row their number, and links that join its group."""
    v, keys, n = rows["v"], rows["keys"], rows["n"]
    linked = v[left] @ v[right].T >= min_cosine
    linked &= rows["c"][left][:, None] != rows["c"][right]
    a, b = np.nonzero(linked)
    if table:
        new = ~(keys[left[a], :table] == keys[right[b], :table]).any(1)
        a, b = a[new], b[new]
    counts = np.zeros(len(v), np.int64)
    np.add.at(counts, left[a], n[right[b]])
    if left is not right:
        np.add.at(counts, right[b], n[left[a]])
    x, y = left[a], right[b]
    root = np.arange(len(v))
    while len(x):
        lowest = root.copy()
        np.minimum.at(lowest, x, root[y])
        np.minimum.at(lowest, y, root[x])
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    return counts, root


def _links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group; groups arrive in order and may span batches."""
    rest: pa.Table | None = None

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = {k: table[k].to_numpy() for k in ("c", "n", "g", "t", "i", "j", "b")}
        if not len(rows["c"]):
            return
        cuts = np.flatnonzero(np.any([np.diff(rows[k]) != 0 for k in ("g", "i", "j")], axis=0)) + 1
        a, b, n = [], [], []
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows["c"])], strict=True):
            if last - first > 1:
                part = table.slice(first, last - first)
                own = {"v": _unit(part["v"].to_pylist()), "keys": np.array(part["keys"].to_pylist()), "c": rows["c"][first:last], "n": rows["n"][first:last]}
                i, j = rows["i"][first], rows["j"][first]
                left = np.flatnonzero(rows["b"][first:last] == i)
                right = left if i == j else np.flatnonzero(rows["b"][first:last] == j)
                counts, root = _compare(own, left, right, int(rows["t"][first]), min_cosine)
                hit = np.flatnonzero((counts > 0) | (root != np.arange(len(root))))
                a.append(own["c"][hit])
                b.append(own["c"][root[hit]])
                n.append(counts[hit])
        if a:
            yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b), "links": np.concatenate(n)})

    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        group = [table[k].to_numpy() for k in ("g", "i", "j")]
        ends = np.flatnonzero(np.any([np.diff(x) != 0 for x in group], axis=0))
        cut = int(ends[-1]) + 1 if len(ends) else 0
        yield from compared(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None:
        yield from compared(rest)


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of ``vec_id, embedding, label``: ``vec_id, n_links, component_id, kept``.

    Vectors link when their labels are equal and their cosine is at least ``min_cosine``.
    Rows without an id or a label, and vectors that are null, zero or hold a null or
    non-finite component, link with nothing. Equal vectors link with each other.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = fine & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    valid = vectors.where(usable).select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    classes = checkpointed(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("c"), F.count("*").alias("n")))
    directions, tables = table_sizes(classes.count(), min_cosine)
    keyed = classes.select("c", "n", F.col("embedding").alias("v"), _buckets(F.col("embedding"), F.col("label"), directions, tables).alias("keys"))
    keyed = checkpointed(keyed)
    buckets = keyed.select("c", F.posexplode("keys").alias("t", "g"))
    crowds = buckets.groupBy("t", "g").agg(F.count("*").alias("m")).where("m > 1")
    blocks = F.ceil(F.col("m") / BLOCK).cast("int")
    shared = buckets.join(crowds, ["t", "g"]).select("c", "t", "g", blocks.alias("blocks"), F.pmod(F.xxhash64("c"), blocks).cast("int").alias("b"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("o")
    shared = shared.select("c", "t", "g", "b", others).select("c", "t", "g", "b", F.least("b", "o").alias("i"), F.greatest("b", "o").alias("j"))
    order = ["t", "g", "i", "j"]
    compared = (
        shared.join(keyed, "c")
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _links(batches, min_cosine), "a long, b long, links long")
    )
    compared = checkpointed(compared)
    roots = connected_components(compared.select("a", "b")).withColumnRenamed("node", "c")
    counts = compared.groupBy(F.col("a").alias("c")).agg(F.sum("links").alias("links"))
    placed = classes.join(counts, "c", "left").join(roots, "c", "left")
    placed = placed.select("label", "embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "c").alias("component_id"))
    rows = vectors.select("vec_id", F.when(usable, F.col("label").cast("long")).alias("label"), "embedding")
    found = rows.join(placed, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all stored embeddings."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
