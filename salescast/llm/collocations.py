"""Phrases whose words occur together more often than apart, counted in HAT-tries.

Every task counts all three-word windows of its texts in a trie over word numbers: a hash
container under each first word, which bursts into one container for each pair of first words
when it grows large. A window that a text's end cuts short is filled up, so sums over
containers also give the counts of words and pairs. When the trie is full, its largest subtrees
are spilled whole, as compressed runs in the order of their words, one run for each group of
prefixes. Spark brings a group's runs together, where they are merged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescast.llm.common import checkpointed, read_table

#: Least occurrences of a phrase; rarer ones are never told apart from chance.
MIN_COUNT = 10
#: A phrase is dropped if a longer one that holds it makes up this share of its occurrences.
PART_OF_LONGER = 50
#: Phrases returned for each language.
BEST = 2_000
UNKNOWN = "und"
#: Windows and words that a task's tries hold; first words with so many windows get a container of their own.
TRIE_SIZE, BURST_AT = 2_000_000, 5_000
#: Bytes of text that are counted together.
BLOCK = 1 << 20
#: Bits of a word's number in a key.
BITS = 21
#: Bytes of text for which one group of prefixes is made.
TEXT_PER_GROUP = 4 << 20
#: Makes A-Z lower case, ends of pieces line breaks, and tabs spaces.
FOLD = bytes(i + 32 if 65 <= i <= 90 else 10 if i in b".,;:!?\n\x0b\x0c\r" else 32 if i == 9 else i for i in range(256))
END = b"\n"


class WordNumbers(dict):
    """Numbers of words, from 1 in order of appearance; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseTrie:
    """Counts of three-word windows in a stream of texts.

    Containers are hash tables by the numbers of all three words. The root's container holds
    the windows of every first word that has no container of its own yet.
    """

    def __init__(self, size: int = TRIE_SIZE, burst_at: int = BURST_AT):
        self.size, self.burst_at = size, burst_at
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        #: The last two words or ends, whose windows aren't complete.
        self.tail = b""
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.numbers = WordNumbers({END: 0})
        self.containers: dict[int, Counter] = {0: Counter()}

    def add(self, text: bytes) -> None:
        self.waiting.append(text)
        self.waiting_bytes += len(text)

    def _count(self, block: bytes) -> None:
        words = pc.list_flatten(pc.split_pattern(pa.array([self.tail + block], pa.binary()), b" "))
        words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
        self.tail = b"".join(w.as_py() + b" " for w in words[-2:])
        kinds = words.dictionary.to_pylist()
        ids = np.fromiter(map(self.numbers.__getitem__, kinds), np.int64, len(kinds))[words.indices.to_numpy()]
        first, second, third = ids[:-2], ids[1:-1], ids[2:] * (ids[1:-1] > 0)
        keys = np.sort((first << 2 * BITS | second << BITS | third)[first > 0])
        own = np.array([a for a in self.containers if a], np.int64)
        begins = np.searchsorted(keys, own << 2 * BITS)
        ends = np.searchsorted(keys, own + 1 << 2 * BITS)
        rest = np.ones(len(keys), bool)
        for a, begin, end in zip(own.tolist(), begins.tolist(), ends.tolist(), strict=True):
            if begin < end:
                self.containers[a].update(keys[begin:end].tolist())
                rest[begin:end] = False
        self.containers[0].update(keys[rest].tolist())

    def runs(self, groups: int, last: bool = False) -> Iterator[tuple[int, bytes]]:
        """Count the texts added so far, and spill subtrees whenever the trie is full (``last``: all of them)."""
        if self.waiting_bytes < BLOCK and not last:
            return
        text = END.join([*self.waiting, END]).translate(FOLD).replace(END, b" \n ")
        self.waiting, self.waiting_bytes, at = [], 0, 0
        while at < len(text):
            until = text.find(b" ", at + BLOCK)
            until = len(text) if until < 0 else until
            self._count(text[at:until])
            at = until
            if self._held() + len(self.numbers) > self.size:
                self._burst()
                yield from self._spill(groups, len(self.numbers) > self.size // 2)
        if last:
            yield from self._spill(groups, True)

    def _held(self) -> int:
        return sum(map(len, self.containers.values()))

    def _burst(self) -> None:
        """Give first words with many windows in the root's container their own."""
        root = self.containers[0]
        keys = np.fromiter(root, np.int64, len(root))
        first, n = np.unique(keys >> 2 * BITS, return_counts=True)
        large = first[n >= self.burst_at]
        self.containers |= {a: Counter() for a in large.tolist()}
        for key in keys[np.isin(keys >> 2 * BITS, large)].tolist():
            self.containers[key >> 2 * BITS][key] = root.pop(key)

    def _spill(self, groups: int, everything: bool) -> Iterator[tuple[int, bytes]]:
        """Runs of the largest subtrees, half the trie or all, by group of prefixes.

        An entry has the first two words (``start``), the third (``next``) and a count. Words have
        entries of their own, with a null ``next``.
        """
        held, keys, n = self._held(), [], []
        left = 0 if everything else held // 2
        for a in sorted(self.containers, key=lambda a: -len(self.containers[a])):
            if held > left or everything:
                box = self.containers[a]
                self.containers[a] = Counter()
                held -= len(box)
                keys.append(np.fromiter(box, np.int64, len(box)))
                n.append(np.fromiter(box.values(), np.int64, len(box)))
        keys, n, words = np.concatenate(keys), np.concatenate(n), list(self.numbers)
        words[0] = b""
        if everything:
            self._start_afresh()
        if not len(keys):
            return
        text = pa.array(words, pa.binary())
        order = pc.sort_indices(text)
        rank = np.empty(len(words), np.int64)
        rank[order.to_numpy()] = np.arange(len(words))
        text, codes = text.take(order), np.fromiter(map(crc32, words), np.int64, len(words))[order.to_numpy()]
        mask = (1 << BITS) - 1
        a, b, c = (rank[x] for x in (keys >> 2 * BITS, keys >> BITS & mask, keys & mask))
        firsts, of = np.unique(a, return_inverse=True)
        keys = np.concatenate([firsts << 2 * BITS, (a << 2 * BITS | b << BITS | c)[b > 0]])
        n = np.concatenate([np.bincount(of, n).astype(np.int64), n[b > 0]])
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        a, b = keys >> 2 * BITS, keys >> BITS & mask
        group = (codes[a] * 31 + codes[b]) % groups
        order = np.argsort(group, kind="stable")
        group, a, b, c, n = (x[order] for x in (group, a, b, keys & mask, n))
        first, second, third = (text.take(pa.array(x)) for x in (a, b, c))
        start = pc.binary_join_element_wise(first, second, b" ")
        run = pa.table({"start": start, "next": pc.if_else(pa.array(b > 0), third, None), "n": n})
        ends = np.flatnonzero(np.diff(group, append=-1)) + 1
        for begin, end in zip([0, *ends], ends, strict=False):
            yield int(group[begin]), _packed(run.slice(begin, end - begin))


def _packed(run: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as to:
        to.write_table(run)
    return sink.getvalue().to_pybytes()


def phrase_counts(documents: DataFrame, trie_size: int = TRIE_SIZE, burst_at: int = BURST_AT) -> DataFrame:
    """Words, pairs and triples that occur at least ``MIN_COUNT`` times in a language: ``lang, phrase, size, n``.

    Size 0 has the number of all words. Phrases stay within pieces of text between punctuation.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // TEXT_PER_GROUP + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(lang: str, last: bool) -> Iterator[pa.RecordBatch]:
            for group, run in tries[lang].runs(groups, last):
                yield pa.record_batch({"lang": pa.array([lang]), "part": pa.array([group], pa.int64()), "run": pa.array([run], pa.binary())})

        tries: defaultdict[str, PhraseTrie] = defaultdict(lambda: PhraseTrie(trie_size, burst_at))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                trie = tries[lang]
                trie.size = trie_size // len(tries)
                trie.add(text.as_py() or b"")
                yield from runs(lang, False)
        for lang in tries:
            yield from runs(lang, True)

    def merge(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        entries = pa.concat_tables([pa.ipc.open_stream(x.as_py()).read_all() for x in runs["run"]])
        alone = pc.is_null(entries["next"])
        words = entries.filter(alone).group_by("start").aggregate([("n", "sum")])
        windows = entries.filter(pc.invert(alone)).group_by(["start", "next"]).aggregate([("n", "sum")])
        pairs = windows.group_by("start").aggregate([("n_sum", "sum")])
        triples = windows.filter(pc.and_(pc.greater_equal(windows["n_sum"], MIN_COUNT), pc.not_equal(windows["next"], b"")))
        found = [
            (0, pa.array([b""]), pa.array([pc.sum(words["n_sum"]).as_py() or 0], pa.int64())),
            (1, pc.binary_slice(words["start"], 0, -1), words["n_sum"]),
            (2, pairs["start"], pairs["n_sum_sum"]),
            (3, pc.binary_join_element_wise(triples["start"], triples["next"], b" "), triples["n_sum"]),
        ]
        tables = [pa.table({"phrase": phrase, "size": pa.array([k] * len(n), pa.int32()), "n": n}) for k, phrase, n in found]
        counted = pa.concat_tables(tables)
        counted = counted.filter(pc.or_(pc.equal(counted["size"], 0), pc.greater_equal(counted["n"], MIN_COUNT)))
        lang = pa.array([key[0].as_py()] * len(counted), pa.string())
        return pa.table({"lang": lang, "phrase": counted["phrase"].cast(pa.string()), "size": counted["size"], "n": counted["n"]})

    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    runs = texts.mapInArrow(count, "lang string, part long, run binary")
    counts = runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words by language, from ``text`` and ``lang``.

    A phrase cut in two scores ``floor(1e6 * n(phrase)^2 / (n(left) * n(right)))``; its weakest cut
    counts. Phrases that mostly occur inside a longer one are dropped. Null texts have no words,
    documents without a language share one (``und``), and repeated rows count each time.
    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase, of both its sides
    and of all words.
    """
    counts = checkpointed(phrase_counts(documents))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start: int | Column, length: int | Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    sides = [counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("left", "l"), ("right", "r"))]
    scored = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"])
    # Decimals of 38 digits keep products of any counts exact.
    score = F.expr("1000000 * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.where("size = 3").select("lang", "a", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < PART_OF_LONGER * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
