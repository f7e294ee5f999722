"""Sampling rates that bring a corpus to target weights per domain.

A classifier learned from a labelled table says how much each document belongs to each
domain. The rates are the non-negative ones closest to one (in least squares, weighted by
tokens) for which the expected tokens of every domain meet its target. They follow from one
multiplier per domain, which projected gradient steps find; each step is a Spark
aggregation over all documents that returns one number per domain.
"""

from __future__ import annotations

import math
import warnings
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.common import checkpointed, read_table, row_key, unused_name

#: Wanted shares of all tokens.
TARGETS = {"good": 0.90, "poor": 0.09, "toxic": 0.01}
#: Labelled documents learned from; the rows with the smallest hash are taken.
MAX_LABELLED = 30_000
#: A token is telling if it occurs in this share of a domain's texts, so many deviations more often than by
#: chance, and so many times as often; the many weak hints of common words would drown the few clear ones. A share of a domain's own texts, so that rare domains keep their tokens, while those
#: of a few copied texts don't stand for one. It also bounds the table that is broadcast.
MIN_SHARE, MIN_TEXTS, MIN_Z, MIN_TIMES = 0.02, 4, 4.0, 2.0
#: Pseudo-occurrences of each token, spread like all tokens.
PRIOR = 2.0
#: Factors of the evidence among which calibration chooses.
FACTORS = (0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.5)
#: Telling tokens that count in full; more of them count by the root of their number, as they aren't independent.
EVIDENCE = 4.0
MAX_STEPS = 100
#: Distance from the targets, as a share of all tokens, at which the steps end.
TOLERANCE = 1e-4
#: Cuts at white space and where a word's letters end.
CUT = r"\s+|(?<=\p{L})(?=[^\p{L}\s])"


def labelled_domains(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``text, domain`` of labelled documents: toxic, and else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    named = labels.select("doc_id", domain.alias("domain")).where("domain is not null")
    named = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.select("doc_id", "text").join(F.broadcast(named), "doc_id").select("text", "domain")


def _sum(columns) -> Column:
    return reduce(add, columns)


def _token_weights(labelled: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """How much likelier (as a logarithm) each telling token is in each domain than in all.

    ``sizes`` are the texts of each domain.
    """
    domains = list(sizes)
    tokens = labelled.select("domain", F.explode(F.array_distinct(F.split(F.coalesce("text", F.lit("")), CUT))).alias("token"))
    counts = tokens.groupBy("token").agg(*[F.count_if(F.col("domain") == d).alias(d) for d in domains])
    n = _sum(map(F.col, domains))
    counts = checkpointed(counts.where((F.col("token") != "") & (n >= MIN_TEXTS)))
    totals = counts.agg(*[F.coalesce(F.sum(d), F.lit(0)).alias(d) for d in domains]).first()
    share = {d: (totals[d] + 1) / (sum(totals) + len(domains)) for d in domains}
    apart = {d: (F.col(d) - n * s) / F.sqrt(n * s * (1 - s) + 1) for d, s in share.items()}
    often = {d: F.greatest(F.lit(MIN_SHARE * sizes[d]), n * share[d] * MIN_TIMES) for d in domains}
    telling = [(F.col(d) >= often[d]) & (z >= MIN_Z) for d, z in apart.items()]
    odds = [F.log((F.col(d) + PRIOR * s) / ((n + PRIOR) * s)).alias(d) for d, s in share.items()]
    return checkpointed(counts.where(reduce(or_, telling)).select("token", *odds))


def _evidence(docs: DataFrame, weights: DataFrame, domains: list[str]) -> DataFrame:
    """``k1, k2, doc_id``, the number of equal rows, tokens in one of them, and the evidence for each domain."""
    k1, k2 = row_key(docs)
    words = F.filter(F.split(F.coalesce("text", F.lit("")), CUT), lambda x: x != "")
    rows = docs.select(k1.alias("k1"), k2.alias("k2"), "doc_id", words.alias("words"))
    rows = rows.select("k1", "k2", "doc_id", F.size("words").alias("size"), F.posexplode_outer(F.array_distinct("words")).alias("at", "token"))
    known = rows.join(F.broadcast(weights), "token", "left")
    n_rows = F.count_if(F.coalesce("at", F.lit(0)) == 0)
    # Each token counts once; repeated rows have theirs together here, and are told by one row's.
    found = {d: F.sum(d) / n_rows / F.sqrt(F.greatest(F.count(d) / n_rows / EVIDENCE, F.lit(1.0))) for d in domains}
    return known.groupBy("k1", "k2", "doc_id").agg(n_rows.alias("n_rows"), F.max("size").cast("long").alias("tokens"), *[F.coalesce(e, F.lit(0.0)).alias(d) for d, e in found.items()])


def _calibrate(held: list[tuple[int, list[float]]], shares: list[float]) -> tuple[float, list[float]]:
    """Factor of the evidence, and what to add for each domain, that suit texts no token was counted in.

    ``held`` has the domain's number and the evidence of each text. For every factor, the additions make the
    mean posteriors equal the domains' shares; the factor with the likeliest domains is taken.
    """
    best = math.inf, 1.0, [math.log(s) for s in shares]
    for factor in FACTORS:
        added = [math.log(s) for s in shares]
        for _ in range(30 if held else 0):
            loss, sums = 0.0, [0.0] * len(shares)
            for domain, evidence in held:
                x = [factor * e + a for e, a in zip(evidence, added, strict=True)]
                top = max(x)
                parts = [math.exp(v - top) for v in x]
                total = sum(parts)
                loss -= x[domain] - top - math.log(total)
                sums = [s + p / total for s, p in zip(sums, parts, strict=True)]
            best = min(best, (loss, factor, added))
            added = [a + math.log(s * len(held) / max(n, 1e-9)) for a, s, n in zip(added, shares, sums, strict=True)]
    return best[1:]


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``k1, k2, doc_id, n_rows, tokens`` and a posterior per domain for each distinct row of ``docs``.

    Tokens are counted in four fifths of the distinct labelled texts; the rest, of which a bounded
    number of scores reaches the driver, tells how far to trust them. Texts without a telling token,
    null and empty ones included, get about the domains' shares of the labelled texts.
    """
    labelled = labelled.select("text", "domain").distinct()
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    sizes = dict.fromkeys(domains, 0) | {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    shares = [(sizes[d] + 1) / (sum(sizes.values()) + len(domains)) for d in domains]
    weights = _token_weights(labelled.where(~held), sizes)
    told = _evidence(labelled.where(held).select(F.col("domain").alias("doc_id"), "text"), weights, domains)
    factor, added = _calibrate([(domains.index(r["doc_id"]), [r[d] for d in domains]) for r in told.collect()], shares)
    scored = _evidence(docs, weights, domains)
    score = {d: F.col(d) * factor + a for d, a in zip(domains, added, strict=True)}
    top = F.greatest(*score.values())
    keys = ["k1", "k2", "doc_id", "n_rows", "tokens"]
    scored = scored.select(*keys, *[F.exp(x - top).alias(d) for d, x in score.items()])
    total = _sum(map(F.col, domains))
    return checkpointed(scored.select(*keys, *[(F.col(d) / total).alias(d) for d in domains]))


def fit_rates(posteriors: DataFrame, targets: dict[str, float]) -> Column:
    """Rate of each row of ``posteriors``, as an expression over its domain columns."""
    domains, n = list(targets), F.col("tokens") * F.col("n_rows")
    share = sum(targets.values())
    have = posteriors.agg(F.coalesce(F.sum(n), F.lit(0)), *[F.coalesce(F.sum(n * F.col(d)), F.lit(0.0)) for d in domains]).first()
    wanted = {d: have[0] * w / share for d, w in targets.items()}
    scale = dict(zip(domains, have[1:], strict=True))
    multipliers = before = dict.fromkeys(domains, 0.0)

    def rate(by: dict[str, float]) -> Column:
        return F.greatest(F.lit(0.0), 1.0 - _sum(F.col(d) * F.lit(m) for d, m in by.items()))

    for k in range(MAX_STEPS):
        # Accelerated gradient: each step starts a little beyond the last one.
        ahead = {d: m + k / (k + 3) * (m - before[d]) for d, m in multipliers.items()}
        tokens = n * rate(ahead)
        got = posteriors.agg(*[F.coalesce(F.sum(tokens * F.col(d)), F.lit(0.0)).alias(d) for d in domains]).first()
        before, multipliers = multipliers, {d: ahead[d] + (got[d] - wanted[d]) / max(scale[d], 1.0) for d in domains}
        if max(abs(got[d] - wanted[d]) for d in domains) <= TOLERANCE * have[0]:
            return rate(ahead)
    missed = {d: round(got[d] / max(have[0], 1), 4) for d in domains}
    warnings.warn(f"the targets can't be met from these documents; shares of the tokens reached: {missed}", stacklevel=2)
    return rate(multipliers)


def sampling_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Posteriors, ``rate`` and ``copies`` for each distinct row of ``docs`` (``doc_id, text``).

    ``copies`` is the rate rounded up or down by the row's hash, so that it is right on average.
    """
    posteriors = domain_posteriors(docs, labelled, list(targets))
    chance = (F.col("k2").cast("double") + 2.0**31) / 2.0**32
    rates = posteriors.withColumn("rate", fit_rates(posteriors, targets))
    return rates.withColumn("copies", F.floor(F.col("rate") + chance))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The mixture: rows of ``docs`` to be used at least once, with their ``rate`` and ``copies``."""
    k1, k2, rate, copies = (unused_name(docs, x) for x in ("k1", "k2", "rate", "copies"))
    rates = sampling_rates(docs, labelled, targets).where("copies > 0")
    rates = rates.select(F.col("k1").alias(k1), F.col("k2").alias(k2), F.col("rate").alias(rate), F.col("copies").alias(copies))
    a, b = row_key(docs)
    return docs.select("*", a.alias(k1), b.alias(k2)).join(rates, [k1, k2]).select(*docs.columns, rate, copies)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain posteriors, sampling rate and copies of every document, for the target weights."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rates = sampling_rates(documents, labelled_domains(documents, read_table(spark, data_dir, "labels")))
    k1, k2 = row_key(documents)
    return documents.select("doc_id", k1.alias("k1"), k2.alias("k2")).join(rates.drop("doc_id"), ["k1", "k2"]).drop("k1", "k2")
