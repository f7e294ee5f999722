"""Language identification with interpolated Kneser-Ney character models, one per language.

Words are runs of letters in lower case. A word's characters and its end are predicted from
up to three characters before them, word start included, so a word's log-probability does
not depend on its neighbours and is worked out once per worker. Counts come from the training
documents and are stored as a table of contexts with the characters that follow them. Workers
hold the most frequent contexts; words with any other context are joined with the table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from salescast.llm.common import checkpointed, crc_fold, read_table, unused_name

ORDER = 4
#: Most frequent contexts that every worker holds; words with others are scored by a join.
HELD_CONTEXTS = 100_000
#: Distinct words joined together, and the least number of groups they are dealt to.
WORDS_AT_ONCE, LEAST_GROUPS = 10_000, 24
#: Words a worker counts or remembers before it starts afresh.
MAX_WORDS = 500_000
#: Standard deviations above a language's usual cross-entropy at which a text is rejected.
REJECT_SIGMA = 8.0
#: Factors of the evidence among which the sharpest honest confidence is chosen.
SHARPNESS = (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)
#: One text in so many sets the limits instead of being counted, in languages of at least so many distinct texts.
LIMIT_SHARE, LIMIT_TEXTS = 10, 200
UNKNOWN = "und"
#: Probability of a character that no training text has: one of the assigned code points.
UNSEEN = 1 / 150_000
START, END = 1, 2
#: Odd multiplier of the n-gram hash, and its powers; a hash is the sum of code times power.
BASE = 0x9E3779B97F4A7C15
POWERS = [np.uint64(pow(BASE, k, 1 << 64)) for k in range(1, ORDER + 1)]
WORD = re.compile(r"[^\W\d_]+")
#: Texts whose word lists are held at the same time, and words scored at the same time.
TEXTS_AT_ONCE, SCORED_AT_ONCE = 1_000, 5_000
RESULT = StructType().add("lang", "string").add("score", "double").add("accepted", "boolean").add("cross_entropy", "double")
SUMS = StructType().add("sums", ArrayType(DoubleType())).add("others", ArrayType(StringType()))
SUMS_KIND = pa.struct({"sums": pa.list_(pa.float64()), "others": pa.list_(pa.string())})


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each with its starts and end, and where each word begins."""
    pad = chr(START) * (ORDER - 1)
    text = pad + (chr(END) + pad).join(words) + chr(END)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.cumsum(lengths) - lengths


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each order 0..ORDER, the hash of the n-gram that ends at each position; 0 at order 0."""
    found = [np.zeros(len(codes), np.uint64)]
    for k, power in enumerate(POWERS):
        own = np.zeros(len(codes), np.uint64)
        own[k:] = (codes[: len(codes) - k].astype(np.uint64) + np.uint64(1)) * power
        found.append(found[-1] + own)
    return found


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest n-grams by language; every shorter one ends one of them."""

    def grams(lang: str, words: Counter) -> pa.RecordBatch:
        codes, _ = _codes(list(words))
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(w) + ORDER for w in words])
        ends = np.flatnonzero(codes != START)
        _, first, group = np.unique(_hashes(codes)[ORDER][ends], return_index=True, return_inverse=True)
        n = np.bincount(group, times[ends]).astype(np.int64)
        texts = [codes[e - ORDER + 1 : e + 1].tobytes().decode("utf-32-le") for e in ends[first].tolist()]
        return pa.record_batch({"lang": pa.array([lang] * len(n)), "gram": pa.array(texts, pa.string()), "n": n})

    seen: dict[str, Counter] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            words = seen.setdefault(lang, Counter())
            held -= len(words)
            words.update(WORD.findall((text.as_py() or "").lower()))
            held += len(words)
            if held > MAX_WORDS:
                largest = max(seen, key=lambda x: len(seen[x]))
                held -= len(seen[largest])
                yield grams(largest, seen.pop(largest))
    yield from (grams(lang, words) for lang, words in seen.items() if words)


def _contexts(labelled: DataFrame) -> DataFrame:
    """Every context of up to three characters with the characters after it (``next``) and their counts.

    Below the longest n-grams, one counts once for each character that comes before it.
    """
    grams = labelled.mapInArrow(_count_grams, "lang string, gram string, n long")
    level = checkpointed(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    found = None
    for k in range(ORDER, 0, -1):
        after = F.struct(F.ascii(F.substring("gram", k, 1)).alias("next"), "n")
        part = level.groupBy("lang", F.substring("gram", 1, k - 1).alias("context")).agg(F.collect_list(after).alias("after"))
        found = part if found is None else found.unionByName(part)
        level = level.groupBy("lang", F.substring("gram", 2, k - 1).alias("gram")).agg(F.count("*").alias("n"))
    return checkpointed(found.select("lang", "context", F.col("after.next").alias("next"), F.col("after.n").alias("n")))


@dataclass
class LanguageModels:
    """Counts of every language, and the limits for confidence and rejection."""

    languages: list[str]
    contexts: DataFrame
    #: What is taken off each count, by order and language.
    discounts: np.ndarray
    #: Cross-entropy of letters drawn by their frequency in each language.
    random: np.ndarray
    #: Each language's usual cross-entropy, its spread over texts, and its spread for one character.
    usual: np.ndarray
    sharpness: float = 1.0


class ContextTables:
    """Kneser-Ney probabilities from the contexts in ``found``, a sorted array of hashes for each order.

    ``whole`` says that a context which isn't there has never been seen.
    """

    def __init__(self, found: pa.Table, languages: list[str], discounts: np.ndarray, whole: bool):
        self.width, self.whole, self.tables = len(languages), whole, []
        sizes = pc.utf8_length(found["context"])
        for k in range(1, ORDER + 1):
            rows = found.filter(pc.equal(sizes, k - 1)).combine_chunks()
            text = np.frombuffer("".join(rows["context"].to_pylist()).encode("utf-32-le"), np.uint32)
            before = np.zeros(len(rows), np.uint64)
            for j in range(k - 1):
                before += (text[k - 2 - j :: k - 1].astype(np.uint64) + np.uint64(1)) * POWERS[j]
            lang = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
            of = np.repeat(np.arange(len(rows)), kinds := pc.list_value_length(rows["next"]).to_numpy())
            after, n = (pc.list_flatten(rows[x]).to_numpy() for x in ("next", "n"))
            total, discount = np.bincount(of, n, len(rows)), discounts[k - 1][lang]
            grams = (before[of] + after.astype(np.uint64) + np.uint64(1)) * POWERS[0]
            own = self._by_language(grams, lang[of], np.maximum(n - discount[of], 0) / total[of], 0.0)
            self.tables.append((*own, *self._by_language(before, lang, discount * kinds / total, 1.0)))

    def _by_language(self, hashes: np.ndarray, lang: np.ndarray, values: np.ndarray, otherwise: float) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(hashes, return_inverse=True)
        table = np.full((len(keys), self.width), otherwise)
        table[at, lang] = values
        return keys, table

    def losses(self, words: list[str]) -> np.ndarray:
        """Negative log-probability of each word (rows) in each language, characters predicted, and 1 if all contexts are known."""
        codes, begins = _codes(words)
        ends = np.flatnonzero(codes != START)
        hashes = _hashes(codes)
        p, known = np.full((len(ends), self.width), UNSEEN), np.ones(len(ends), bool)
        for k, (keys, own, tops, rest) in enumerate(self.tables, 1):
            factor, there = _lookup(tops, rest, hashes[k - 1][ends - 1] if k > 1 else hashes[0][ends], 1.0)
            p *= factor
            p += _lookup(keys, own, hashes[k][ends], 0.0)[0]
            known &= there | self.whole
        first = np.searchsorted(ends, begins)
        found = np.column_stack([np.add.reduceat(-np.log(p), first, axis=0), [len(w) + 1 for w in words], np.logical_and.reduceat(known, first)])
        # Signs such as fractions and raised digits pass for letters in patterns; alone, they tell nothing.
        found[[not w.isalpha() and not any(map(str.isalpha, w)) for w in words]] = [0] * (self.width + 1) + [1]
        return found


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.full((len(wanted), values.shape[1]), otherwise), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    there = keys[at] == wanted
    return np.where(there[:, None], values[at], otherwise), there


class WordMemory(dict):
    """Row numbers of the words seen so far, and their losses; its size is bounded."""

    def __init__(self, tables: ContextTables):
        self.tables, self.new, self.known = tables, [], np.zeros((0, tables.width + 2))

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def sums(self, texts: list[str | None]) -> Iterator[dict]:
        """Summed losses and characters of each text's words, and the words that the tables can't tell."""
        if len(self) > MAX_WORDS:
            self.clear()
            self.known = self.known[:0]
        found = [WORD.findall((t or "").lower()) for t in texts]
        rows = [list(map(self.__getitem__, words)) for words in found]
        parts = [self.tables.losses(self.new[k : k + SCORED_AT_ONCE]) for k in range(0, len(self.new), SCORED_AT_ONCE)]
        self.known, self.new = np.concatenate([self.known, *parts]) if parts else self.known, []
        for words, at in zip(found, rows, strict=True):
            own = self.known[at] if at else self.known[:0]
            if (told := own[:, -1] > 0).all():
                yield {"sums": own[:, :-1].sum(0), "others": []}
            else:
                yield {"sums": own[told, :-1].sum(0), "others": [words[i] for i in np.flatnonzero(~told)]}


def _joined_losses(words: DataFrame, models: LanguageModels) -> DataFrame:
    """``word`` and ``losses`` by language and, last, the characters predicted, from the stored contexts."""
    groups = max(LEAST_GROUPS, words.count() // WORDS_AT_ONCE + 1)
    dealt = words.select(F.pmod(F.xxhash64("word"), F.lit(groups)).alias("part"), "word")

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for part, word in zip(batch["part"].to_pylist(), batch["word"].to_pylist(), strict=True):
                text = chr(START) * (ORDER - 1) + word
                seen.update((part, text[i : i + ORDER - 1]) for i in range(len(word) + 1))
            seen |= {(part, x[k:]) for part, x in seen for k in range(1, ORDER)}
            yield pa.record_batch({"part": pa.array([x for x, _ in seen], pa.int64()), "context": pa.array([x for _, x in seen], pa.string())})

    contexts = dealt.mapInArrow(needed, "part long, context string").distinct().join(models.contexts, "context")
    languages, discounts = models.languages, models.discounts

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        texts = own["word"].to_pylist()
        losses = ContextTables(found, languages, discounts, True).losses(texts)[:, :-1] if texts else []
        return pa.table({"word": pa.array(texts, pa.string()), "losses": pa.array(list(losses), pa.list_(pa.float64()))})

    both = dealt.groupBy("part").cogroup(contexts.groupBy("part"))
    return both.applyInArrow(score, "word string, losses array<double>")


def _with_sums(docs: DataFrame, models: LanguageModels, column: str, held: int) -> DataFrame:
    """``docs`` with ``column``: losses of ``text`` by language and, last, the characters predicted."""
    frequent = models.contexts.groupBy("context").agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    whole = frequent.count() <= held
    if whole:
        found = models.contexts
    else:
        found = models.contexts.join(frequent.orderBy(F.desc("total"), "context").limit(held), "context", "left_semi")
    tables = ContextTables(found.select("lang", "context", "next", "n").toArrow(), models.languages, models.discounts, whole)
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    @F.arrow_udf(SUMS)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = WordMemory(shared.value)
        for texts in batches:
            parts = [texts.slice(k, TEXTS_AT_ONCE).to_pylist() for k in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pa.array([x for part in parts for x in memory.sums(part)], SUMS_KIND)

    if whole:
        return docs.withColumn(column, of("text")["sums"])
    k1, k2, more = (unused_name(docs, x) for x in ("k1", "k2", "more"))
    keyed = docs.withColumns({k1: F.xxhash64("text"), k2: F.hash("text")})
    # Copies of a text have the same rows, which count once.
    pairs = checkpointed(keyed.select(k1, k2, F.posexplode(of("text")["others"]).alias("at", "word")).distinct())
    losses = _joined_losses(pairs.select("word").distinct(), models)
    sums = [F.sum(F.col("losses")[i]) for i in range(len(models.languages) + 1)]
    joined = checkpointed(pairs.join(losses, "word").groupBy(k1, k2).agg(F.array(*sums).alias(more)))
    summed = keyed.join(joined, [k1, k2], "left").withColumn(column, of("text")["sums"])
    both = F.when(F.col(more).isNull(), F.col(column)).otherwise(F.zip_with(column, more, lambda a, b: a + b))
    return summed.withColumn(column, both).select(*docs.columns, column)


def _calibrate(texts: DataFrame, models: LanguageModels, held: int) -> None:
    """Take each language's usual cross-entropy and spread from its distinct ``texts``, and the confidence."""
    texts = texts.where(F.col("lang").isin(models.languages))
    scored = _with_sums(texts, models, "sums", held)
    scored = scored.select("lang", F.xxhash64("text").alias("k1"), F.hash("text").alias("k2"), "sums").dropDuplicates(["lang", "k1", "k2"])
    chars, n = F.col("sums")[len(models.languages)], len(models.languages)
    own = F.col("sums")[F.array_position(F.array(*map(F.lit, models.languages)), F.col("lang")).cast("int") - 1]
    least = F.array_min(F.slice("sums", 1, n))
    rows = scored.where(chars > 0).select("lang", chars.alias("c"), own.alias("own"), least.alias("least"), F.slice("sums", 1, n).alias("all"))
    e = F.col("own") / F.col("c")

    def surprise(s: float) -> Column:
        shares = F.aggregate("all", F.lit(0.0), lambda t, x: t + F.exp((F.col("least") - x) * s))
        return F.sum(F.least((F.col("own") - F.col("least")) * s + F.log(shares), F.lit(20.0)))

    found = rows.groupBy("lang").agg(
        F.percentile_approx(e, 0.5, 10_000).alias("middle"),
        F.stddev_pop(e).alias("spread"),
        F.avg(F.col("own") * e).alias("squares"),
        F.avg("own").alias("own"),
        F.avg("c").alias("chars"),
        *[surprise(s).alias(f"s{i}") for i, s in enumerate(SHARPNESS)],
    )
    loss = np.zeros(len(SHARPNESS))
    for r in found.collect():
        noise = r["squares"] - 2 * r["middle"] * r["own"] + r["middle"] ** 2 * r["chars"]
        models.usual[models.languages.index(r["lang"])] = r["middle"], r["spread"], np.sqrt(max(noise, 0.0))
        loss += [r[f"s{i}"] for i in range(len(SHARPNESS))]
    models.sharpness = SHARPNESS[int(np.argmin(loss))]
    # Where no text with a letter was left to tell, only what looks like random letters is rejected.
    untold = models.usual[:, 0] == 0
    models.usual[untold, 0] = models.random[untold]


def train(labelled: DataFrame, held: int = HELD_CONTEXTS) -> LanguageModels:
    """Models of the languages in ``labelled`` (``text, lang``); rows without a language don't count.

    A tenth of the distinct texts isn't counted but sets the limits for rejection and confidence, which
    so hold for new texts. Languages with few texts use all of them for both.
    Without any labelled text that has a letter, there are no languages, and every text is unknown.
    """
    labelled = labelled.where("lang is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    large = F.col("lang").isin([r["lang"] for r in sizes.where(F.col("n") >= LIMIT_TEXTS).collect()])
    apart = F.pmod(F.xxhash64("text"), F.lit(LIMIT_SHARE)) == 0
    contexts = _contexts(labelled.where(~(large & apart)))
    kinds = contexts.groupBy("lang", F.length("context").alias("k")).agg(
        F.sum(F.size(F.filter("n", lambda x: x == 1))).alias("n1"), F.sum(F.size(F.filter("n", lambda x: x == 2))).alias("n2")
    )
    kinds = kinds.collect()
    if not kinds:
        return LanguageModels([], contexts, np.zeros((ORDER, 0)), np.zeros(0), np.zeros((0, 3)))
    languages = sorted({r["lang"] for r in kinds})
    discounts = np.zeros((ORDER, len(languages)))
    for r in kinds:
        discounts[r["k"], languages.index(r["lang"])] = np.clip(r["n1"] / max(r["n1"] + 2 * r["n2"], 1), 0.1, 0.9)
    letters = contexts.where(F.length("context") == ORDER - 1).select("lang", F.explode(F.arrays_zip("next", "n")).alias("x"))
    letters = letters.groupBy("lang", "x.next").agg(F.sum("x.n").alias("n")).groupBy("lang")
    entropy = letters.agg((F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("h")).collect()
    random = np.array([r["h"] for r in sorted(entropy, key=lambda r: r["lang"])])
    models = LanguageModels(languages, contexts, discounts, random, np.zeros((len(languages), 3)))
    _calibrate(labelled.where(~large | apart), models, held)
    return models


def identify(docs: DataFrame, models: LanguageModels, column: str = "language", held: int = HELD_CONTEXTS) -> DataFrame:
    """``docs`` with a struct ``column``: lang, score, accepted and cross_entropy of ``text``.

    ``score`` is the confidence in the language, from 0 to 1. A text is accepted unless its
    cross-entropy lies far above what is usual for its language and nearer to that of letters
    drawn by their frequency. Null texts and texts without a letter get ``und``, score 0, and
    are not accepted; signs such as fractions are no letters.
    """
    languages, random, usual, sharpness = models.languages, models.random, models.usual, models.sharpness
    if not languages:
        unknown = [F.lit(x).alias(name) for name, x in zip(RESULT.names, (UNKNOWN, 0.0, False, 0.0), strict=True)]
        return docs.withColumn(column, F.struct(*unknown))

    @F.arrow_udf(RESULT)
    def decide(sums: pa.Array) -> pa.Array:
        values = pc.list_flatten(sums).to_numpy(zero_copy_only=False).reshape(-1, len(languages) + 1)
        losses, chars = values[:, :-1], values[:, -1]
        best, lowest, some = losses.argmin(1), losses.min(1), chars > 0
        share = 1 / np.exp(-sharpness * (losses - lowest[:, None])).sum(1)
        entropy = lowest / np.maximum(chars, 1)
        middle, spread, noise = usual[best].T
        off = REJECT_SIGMA * np.maximum(spread, noise / np.sqrt(np.maximum(chars, 1)))
        limit = middle + np.maximum(off, (random[best] - middle) / 2)
        names = np.where(some, np.array(languages, object)[best], UNKNOWN)
        found = [pa.array(names, pa.string()), np.where(some, share, 0.0), some & (entropy <= limit), np.where(some, entropy, 0.0)]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], RESULT.names)

    sums = unused_name(docs, "sums")
    return _with_sums(docs, models, sums, held).withColumn(column, decide(sums)).drop(sums)


def _training_rows(documents: DataFrame) -> DataFrame:
    return documents.where(crc_fold(F.col("doc_id"), 3) != 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of three is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents.select("doc_id", "text"), train(_training_rows(documents)), "r")
    return found.select(
        "doc_id",
        (crc_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("r.lang").alias("lang_pred"),
        F.col("r.score").alias("score"),
        F.col("r.accepted").alias("accepted"),
        F.col("r.cross_entropy").alias("cross_entropy"),
    )


def keep_known_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is accepted as one of the languages of ``labelled``."""
    name = unused_name(docs, "language")
    return identify(docs, train(_training_rows(labelled)), name).where(F.col(name)["accepted"]).drop(name)
