"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A fingerprint is the bitwise majority of the XXH64 values of a text's word shingles.
Fingerprints that differ in at most two bits are linked, and links make groups.

Candidates come from the binary Golay code. The 64 bits are cut into three segments of at
most 23 bits. Two fingerprints at distance two or less always have a segment that is equal
while the next one (in cyclic order) differs in one bit at most. Decoding a segment to its
nearest codeword, and, for words at the code's covering radius, also to the five codewords
one step further, gives neighbours at distance one a codeword in common. One key is
therefore an equal segment together with a codeword of the next.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from salescast.llm.common import checkpointed, read_table, row_key, unused_name
from salescast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text needs.
BLOCK = 1 << 16
#: Segments of a fingerprint as (lowest bit, bits).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Keys with more fingerprints than this are linked through shared neighbours, not pairwise.
PAIRWISE = 64


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in UTF-8; zero if it has no words, the whole text if it has few."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle_words + 1)
    ends = [s - 1 for s in starts[min(shingle_words, len(words)) :]]
    votes = np.zeros(64, np.int64)
    for k in range(0, n, BLOCK):
        pieces = map(joined.__getitem__, map(slice, starts[k : min(k + BLOCK, n)], ends[k : k + BLOCK]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long in ``column``."""

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return docs.withColumn(column, of(F.col("text").cast("binary")))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for shift in range(11, -1, -1):
        rest ^= ((rest >> (shift + 11)) & 1) * (GENERATOR << shift)
    return rest


@cache
def _error_patterns() -> np.ndarray:
    """Per syndrome, the bit errors that lead to a codeword: one, or six where the nearest is three away."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    nearest = [9] * (1 << 11)
    for weight in range(5):
        patterns = np.array([sum(1 << i for i in c) for c in combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _syndromes(patterns).tolist(), strict=True):
            nearest[syndrome] = min(nearest[syndrome], weight)
            if weight == nearest[syndrome] or weight == nearest[syndrome] + 1 == 4:
                found[syndrome].append(pattern)
    return np.array([x * 6 if len(x) == 1 else x for x in found], np.int64)


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """A row of keys per fingerprint; fingerprints two bits apart or closer have a key in common.

    The first of every six keys of a segment is its nearest codeword's, and the other
    fingerprint of a close pair has that one among its six.
    """
    parts = [(fingerprints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1) for at, bits in SEGMENTS]
    keys = []
    for k, exact in enumerate(parts):
        fuzzy = parts[(k + 1) % len(parts)]
        codewords = fuzzy[:, None] ^ _error_patterns()[_syndromes(fuzzy)]
        keys.append((k << 46) | (exact[:, None] << 23) | codewords)
    return np.concatenate(keys, axis=1)


@F.arrow_udf(ArrayType(LongType()))
def _distinct_keys(fingerprints: pa.Array) -> pa.Array:
    return pa.array([list(set(row)) for row in fuzzy_keys(fingerprints.to_numpy(zero_copy_only=False)).tolist()], pa.list_(pa.int64()))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints ``f`` at most ``max_bits`` bits apart.

    Under a key with few fingerprints every pair is checked. Under a crowded one, the
    fingerprints are linked through the values one bit (or none) away from each: two that
    share such a value are at most two bits apart, and all that do get a link to the
    smallest. That takes 65 rows a fingerprint however many there are, and joins the same groups.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fuzzy keys find fingerprints that differ in 0, 1 or 2 bits")
    keys = fingerprints.select("f", F.explode(_distinct_keys("f")).alias("key"))
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(keys.join(counts, "key"))
    few = shared.where(F.col("n") <= PAIRWISE).select("key", "f")
    apart = F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f")))
    pairs = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.f") < F.col("y.f")) & (apart <= max_bits))
        .select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))
    )
    crowded = shared.where(F.col("n") > PAIRWISE).select("f").distinct()
    if max_bits < 2:
        near = crowded.alias("x").join(
            crowded.select(F.explode(_flips(F.col("f"), max_bits)).alias("g"), "f").alias("y"),
            (F.col("x.f") == F.col("y.g")) & (F.col("x.f") < F.col("y.f")),
        )
        return pairs.unionByName(near.select(F.col("x.f").alias("a"), F.col("y.f").alias("b")))
    around = crowded.select("f", F.explode(_flips(F.col("f"), 1)).alias("g"))
    hubs = around.groupBy("g").agg(F.min("f").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = around.join(hubs, "g").where("f <> a").select("a", F.col("f").alias("b"))
    return pairs.unionByName(stars)


def _flips(f, bits: int):
    """The fingerprint itself and, for one bit, all 64 values one bit away."""
    same = F.array(f)
    if not bits:
        return same
    return F.concat(same, F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: f.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, k1, k2`` (a key made of id and text), the fingerprint ``f``, the group's
    own key ``root`` and ``component_id``, the smallest doc_id reachable over links; that is
    null only where no row of the group has an id. Null and empty texts have fingerprint
    zero and link like any other. Repeated rows stay repeated.
    """
    k1, k2 = row_key(docs)
    marked = with_fingerprint(docs.select("doc_id", "text", k1.alias("k1"), k2.alias("k2")), "f", shingle_words)
    marked = checkpointed(marked.drop("text"))
    classes = checkpointed(marked.groupBy("f").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(classes.select("f"), max_bits))
    placed = classes.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(smallest, "root").select("f", "root", "component_id"), "f")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest doc_id of every near-duplicate group, with all columns of ``docs``.

    Rows without an id come last in a group. Of rows equal in id and text one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    winners = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min(F.struct("k1", "k2")).alias("w"))
        .select("w.k1", "w.k2")
    )
    k1, k2 = (unused_name(docs, x) for x in ("k1", "k2"))
    keyed = docs.select("*", *[x.alias(name) for x, name in zip(row_key(docs), (k1, k2), strict=True)])
    winners = winners.withColumnsRenamed({"k1": k1, "k2": k2})
    return keyed.join(winners, [k1, k2], "left_semi").dropDuplicates([k1, k2]).drop(k1, k2)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")
