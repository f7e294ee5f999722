"""Toxic passages by maximum-scoring segments over word log-odds.

A token is a word, or its stem (its first letters) where the word itself tells nothing, so
that compounds and inflected forms of a toxic word count. A token's score is its log-odds
between toxic and other training texts under a Dirichlet prior from both together, less a
fixed cost per word; tokens without a significant difference, and repetitions within a short distance, only cost. A linear scan lists every maximal segment, and segments whose score
is unlikely for a clean text of that length under an extreme-value law are toxic passages.
A logistic curve turns their joint evidence into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from salescast.llm.common import checkpointed, crc_fold, read_table

#: Training documents of either label; the rows with the smallest hash are taken.
MAX_PER_LABEL = 10_000
#: Standard deviations by which a word's log-odds must differ from zero to count.
MIN_Z = 3.0
#: Pseudo-counts that the prior adds to either side: for every token, and shared out by frequency.
PRIOR_EACH, PRIOR_SHARED = 0.5, 1_000.0
#: Lengths of the stems by which words without a score of their own are judged.
STEMS = (6, 5, 4)
#: Most telling words kept; bounds the model that every worker gets.
MAX_VOCABULARY = 100_000
#: What each word of a passage costs.
WORD_COST = 0.25
#: Words after which a repeated word scores again.
REPEAT_DISTANCE = 30
#: Chance of a segment in a clean text of the same length below which it is reported.
MAX_CHANCE = 0.01
#: Words whose scores a worker remembers.
MAX_WORDS = 500_000
WORD = re.compile(r"[^\W\d_]+")
RESULT = (
    StructType()
    .add("score", DoubleType())
    .add("starts", ArrayType(IntegerType()))
    .add("ends", ArrayType(IntegerType()))
    .add("evidence", ArrayType(DoubleType()))
)
RESULT_KIND = pa.struct(
    {
        "score": pa.float64(),
        "starts": pa.list_(pa.int32()),
        "ends": pa.list_(pa.int32()),
        "evidence": pa.list_(pa.float64()),
    }
)


def maximal_segments(at: list[int], scores: list[float], cost: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments, as (score, first word, last word).

    ``at`` lists the words that score above zero and ``scores`` their scores; every other
    word costs ``cost``. Segments are disjoint and none can be joined or extended for more.
    """
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    lower: list[int] = []  # for each, the nearest earlier one with a lower sum before, so that no search is walked twice
    total, last = 0.0, -1
    for i, score in zip(at, scores, strict=True):
        total -= cost * (i - last - 1)
        before, total, first, last = total, total + score, i, i
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k = lower[k]
            if k < 0 or found[k][1] >= total:
                found.append((before, total, first, i))
                lower.append(k)
                break
            before, _, first, _ = found[k]
            del found[k:], lower[k:]
    return [(after - before, first, end) for before, after, first, end in found]


def stems(word: str) -> list[str]:
    return [word[:k] + "-" for k in STEMS if len(word) >= k]


class WordScores(dict):
    """Scores of words, with those of unknown words worked out from their stems."""

    def __init__(self, weights: dict[str, float]):
        super().__init__(weights)
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > len(self.weights) + MAX_WORDS:
            self.clear()
            self.update(self.weights)
        self[word] = score = next((self.weights[x] for x in stems(word) if x in self.weights), 0.0)
        return score

    def __reduce__(self):
        return WordScores, (self.weights,)


@dataclass
class ToxicityModel:
    weights: WordScores
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, text: str | None) -> tuple[list[tuple[float, int, int]], int]:
        words = WORD.findall((text or "").lower())
        scores = np.fromiter(map(self.weights.__getitem__, words), np.float64, len(words)) - WORD_COST
        at, last = [], {}
        for i in np.flatnonzero(scores > 0).tolist():
            if i - last.get(words[i], -REPEAT_DISTANCE) >= REPEAT_DISTANCE:
                last[words[i]] = i
                at.append(i)
        return maximal_segments(at, scores[at].tolist(), WORD_COST), len(words)

    def evidence(self, score: float, n_words: int) -> float:
        """Negative log of the chance that a clean text of ``n_words`` has a segment this good."""
        x = (score - np.log(max(n_words, 1)) * self.scale - self.location) / self.scale
        return float(x if x > 30 else -np.log(-np.expm1(-np.exp(-x))))

    def judge(self, text: str | None) -> dict:
        segments, n = self.segments(text)
        weighed = [(self.evidence(s, n), a, b + 1) for s, a, b in segments]
        passages = [x for x in weighed if x[0] > -np.log(MAX_CHANCE)]
        joint = max((x[0] for x in weighed), default=0.0)
        score = 1 / (1 + np.exp(np.clip(-(self.offset + self.slope * np.log1p(joint)), -500, 500)))
        return {
            "score": float(score),
            "starts": [a for _, a, _ in passages],
            "ends": [b for _, _, b in passages],
            "evidence": [e for e, _, _ in passages],
        }


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every token occurs."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
            words = set(WORD.findall((text.as_py() or "").lower()))
            counts[toxic].update(words | {x for w in words for x in stems(w)})
    for toxic, words in counts.items():
        n = pa.array(list(words.values()), pa.int64())
        yield pa.record_batch({"toxic": pa.array([toxic] * len(n), pa.int32()), "token": pa.array(list(words), pa.string()), "n": n})


def _token_weights(labelled: DataFrame) -> dict[str, float]:
    """Log-odds, less one standard error, of the tokens that differ significantly between toxic and other texts."""
    tokens = labelled.select("toxic", "text").mapInArrow(_count_tokens, "toxic int, token string, n long")
    tokens = checkpointed(
        tokens.groupBy("token").agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("y"),
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("x"),
        )
    )
    total = tokens.agg(F.coalesce(F.sum("y"), F.lit(0)), F.coalesce(F.sum("x"), F.lit(0))).first()
    n_y, n_x = float(total[0]) + PRIOR_SHARED, float(total[1]) + PRIOR_SHARED
    prior = PRIOR_EACH + (F.col("x") + F.col("y")) * PRIOR_SHARED / (n_x + n_y)
    y, x = F.col("y") + prior, F.col("x") + prior
    odds = F.log(y / n_y) - F.log(x / n_x)
    error = F.sqrt(1 / y + 1 / x)
    scored = tokens.select("token", (odds - F.signum(odds) * error).alias("w"), (odds / error).alias("z"))
    best = scored.where(F.abs("z") >= MIN_Z).orderBy(F.desc(F.abs("z")), "token").limit(MAX_VOCABULARY)
    return {r["token"]: r["w"] for r in best.select("token", "w").toLocalIterator()}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, lightly held to zero."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta += np.linalg.solve(bend, design.T @ (y - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def train(labelled: DataFrame) -> ToxicityModel:
    """Model from ``text`` and ``toxic`` (0 or 1); both labels should occur."""
    model = ToxicityModel(WordScores(_token_weights(labelled)))

    @F.arrow_udf(ArrayType(DoubleType()))
    def best(texts: pa.Array) -> pa.Array:
        found = [model.segments(x.as_py()) for x in texts]
        return pa.array([[max((s for s, _, _ in segments), default=0.0), n] for segments, n in found], pa.list_(pa.float64()))

    rows = labelled.select("toxic", best("text").alias("b")).toPandas()
    if rows.empty:
        return model
    toxic = rows["toxic"].to_numpy(np.float64)
    score, n = np.array(rows["b"].tolist()).T
    clean = score[(toxic == 0) & (n > 0)]
    if len(clean) > 1:
        # Best scores of clean texts follow a Gumbel law that moves with the log of the length.
        size = np.log(n[(toxic == 0) & (n > 0)])
        for _ in range(20):
            rest = clean - model.scale * size
            model.scale = max(0.25, float(rest.std() * np.sqrt(6) / np.pi))
        model.location = float((clean - model.scale * size).mean() - np.euler_gamma * model.scale)
    joint = np.array([model.evidence(s, k) if s > 0 else 0.0 for s, k in zip(score, n, strict=True)])
    model.slope, model.offset = _logistic(np.log1p(joint), toxic)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    """``docs`` with a struct ``column``: the probability that ``text`` is toxic, and its passages.

    Passages are given by word positions (``starts``, exclusive ``ends``) with the negative log
    of their chance. Null and empty texts have none and get the probability of no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.judge(x.as_py()) for x in texts], RESULT_KIND)

    return docs.withColumn(column, of("text"))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = MAX_PER_LABEL) -> DataFrame:
    """Distinct ``text, toxic`` of at most ``per_label`` labelled documents of each label."""
    key = F.xxhash64("doc_id")
    parts = [
        labels.where(F.col("toxic") == x).select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(key, "doc_id").limit(per_label)
        for x in (0, 1)
    ]
    return documents.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("text", "toxic").distinct()


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; one fold of five is held out of training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    model = train(labelled_sample(documents, labels.where(~held_out)))
    found = with_toxicity(documents.select("doc_id", "text"), model, "r")
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("r.score").alias("score"),
        (F.col("r.score") >= 0.5).cast("int").alias("predicted"),
        F.size("r.starts").alias("n_passages"),
    )
