"""Secrets in texts, with weak candidates confirmed by the other parts of a credential.

Some strings are secrets by their form alone: values assigned to names such as ``password``,
access key ids, and long runs of hexadecimal digits. Others, such as a random-looking token,
are only suspicious. Such a candidate is reported when an identifier and an endpoint, or an
access key id, stand in its scope, the characters around it. Parts are matched with an
interval join, in which every part meets only those in its own and the neighbouring bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescast.llm.common import checkpointed, read_table, row_key, unused_name

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Shortest value of an assignment that counts.
MIN_VALUE = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Parts that mean nothing alone.
CANDIDATE = r"[A-Za-z0-9+/_.=-]{20,}"
IDENTIFIER = r"""(?i:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""
ENDPOINT = r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+"""
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": ACCESS_KEY,
    "hex": HEX,
    "credential": CANDIDATE,
    "identifier": IDENTIFIER,
    "endpoint": ENDPOINT,
}
KINDS = list(PATTERNS)
#: Characters between the starts of a candidate and of the parts that confirm it.
SCOPE = 400
REDACTED = "<secret>"


def _pieces(text: Column, pattern: str) -> tuple[Column, Column]:
    """Texts before, between and after the matches of a pattern, and the matches."""
    return F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _counts(match: Column, kind: str) -> Column:
    """Whether a match has what its pattern can't say."""
    if kind == "assign":
        return F.char_length(F.regexp_extract(match, ASSIGNMENT, 1)) >= MIN_VALUE
    if kind == "credential":
        return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return F.lit(True)


def _found(text: Column, kind: str) -> Column:
    """Per match: kind, characters since the last match, length, and whether it counts."""
    between, matches = _pieces(text, PATTERNS[kind])
    found = F.zip_with(
        between,
        matches,
        lambda gap, match: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.char_length(gap).alias("gap"),
            F.char_length(match).alias("size"),
            _counts(match, kind).alias("counts"),
        ),
    )
    return F.filter(found, lambda x: x["size"].isNotNull())


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans of secrets in the distinct rows of ``docs`` (``doc_id, text``), one row per span.

    Returns the row's key ``k1, k2``, the ``kind``'s number, the match's number ``i`` among
    its kind, ``start`` and exclusive ``end`` in characters. Null texts have no spans.
    """
    k1, k2 = row_key(docs)
    kinds = [_found(F.col("text"), kind) for kind in KINDS]
    rows = docs.select(k1.alias("k1"), k2.alias("k2"), "text").select("k1", "k2", F.explode(F.array(*kinds)).alias("m"))
    rows = rows.select("k1", "k2", F.posexplode("m").alias("i", "m")).select("k1", "k2", "i", "m.*").distinct()
    so_far = Window.partitionBy("k1", "k2", "kind").orderBy("i")
    ends = F.sum(F.col("gap") + F.col("size")).over(so_far)
    spans = rows.select("k1", "k2", "kind", "i", "counts", (ends - F.col("size")).alias("start"), ends.alias("end"))
    spans = checkpointed(spans.where("counts").drop("counts"))
    alone = spans.where(F.col("kind") < KINDS.index("credential"))
    return alone.unionByName(_confirmed(spans))


def _confirmed(spans: DataFrame) -> DataFrame:
    """Candidates whose scope holds an access key id, or an identifier and an endpoint."""
    place = F.floor(F.col("start") / SCOPE)
    weak = spans.where(F.col("kind") == KINDS.index("credential")).withColumn("bin", place)
    parts = spans.where(F.col("kind").isin([KINDS.index(k) for k in ("access", "identifier", "endpoint")]))
    parts = parts.select(
        "k1",
        "k2",
        F.col("kind").alias("part"),
        F.col("start").alias("at"),
        F.col("end").alias("until"),
        F.explode(F.array(place - 1, place, place + 1)).alias("bin"),
    )
    # A part of a candidate, such as a path of an address, doesn't confirm it.
    apart = (F.col("until") <= F.col("start")) | (F.col("at") >= F.col("end"))
    near = weak.join(parts, ["k1", "k2", "bin"]).where(apart & (F.abs(F.col("start") - F.col("at")) <= SCOPE))
    has = {k: F.max(F.col("part") == KINDS.index(k)) for k in ("access", "identifier", "endpoint")}
    return (
        near.groupBy("k1", "k2", "kind", "i", "start", "end")
        .agg((has["access"] | (has["identifier"] & has["endpoint"])).alias("confirmed"))
        .where("confirmed")
        .drop("confirmed")
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those, and the list of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = secret_spans(docs).groupBy("k1", "k2").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("s")
    )
    k1, k2 = row_key(docs)
    found = docs.select("doc_id", k1.alias("k1"), k2.alias("k2")).join(spans, ["k1", "k2"], "left")
    found = found.select("doc_id", F.coalesce("s", F.array().cast(spans.schema["s"].dataType)).alias("s"))
    base = F.filter("s", lambda x: x["kind"] < KINDS.index("credential"))

    def number(kind: str) -> Column:
        return F.size(F.filter("s", lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("s")).alias("spans"),
    )


def _replaced(text: Column, kind: str, chosen) -> Column:
    """``text`` with the matches of a kind replaced where ``chosen(match, number)`` holds."""
    between, matches = _pieces(text, PATTERNS[kind])
    numbered = F.transform(matches, lambda m, i: F.when(chosen(m, i), F.lit(REDACTED)).otherwise(m))
    return F.array_join(F.zip_with(between, numbered, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``<secret>`` in ``text`` wherever ``secret_spans`` finds a secret.

    All rows and columns stay, and texts without secrets don't change.
    """
    k1, k2, numbers = (unused_name(docs, x) for x in ("k1", "k2", "numbers"))
    confirmed = secret_spans(docs.select("doc_id", "text")).where(F.col("kind") == KINDS.index("credential"))
    confirmed = confirmed.groupBy(F.col("k1").alias(k1), F.col("k2").alias(k2)).agg(F.collect_set("i").alias(numbers))
    a, b = row_key(docs)
    rows = docs.select("*", a.alias(k1), b.alias(k2)).join(confirmed, [k1, k2], "left")
    text = F.col("text")
    linked = _replaced(text, "credential", lambda m, i: F.array_contains(numbers, i))
    text = F.when(F.col(numbers).isNull(), text).otherwise(linked)
    rows = rows.withColumn("text", text)
    text = F.col("text")
    assigned = F.when(text.rlike(ASSIGNMENT), _replaced(text, "assign", lambda m, _: _counts(m, "assign"))).otherwise(text)
    return rows.withColumn("text", F.regexp_replace(assigned, f"{ACCESS_KEY}|{HEX}", REDACTED)).select(docs.columns)
