"""Benchmark decontamination with a generalised suffix automaton of the test items.

Texts are read as words of letters, digits and non-ASCII characters, ASCII upper case
lowered. The automaton accepts every run of words that some item has. Streaming a document
through it gives, at each word, the longest run that ends there and occurs in an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from salescast.llm.common import checkpointed, read_table, unused_name

#: Words that must match in a row; an item with fewer must match as a whole.
WINDOW = 10
#: Share of matching words above which a document goes, rather than the matching spans.
MAX_COVERAGE = 0.5
#: Item words in one automaton; more items are matched in further passes over the documents.
MAX_ITEM_WORDS = 200_000
#: Maps every byte outside words to a space, and A-Z to a-z.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
RUN = re.compile(rb"[^ ]+")
OVERLAP = (
    StructType()
    .add("n_words", IntegerType())
    .add("starts", ArrayType(IntegerType()))
    .add("ends", ArrayType(IntegerType()))
    .add("items", ArrayType(StringType()))
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of items, which knows the items that hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words]) for name, words in items if words]
        for _, words in coded:
            state = 0
            for w in words:
                state = self._extend(state, w)
        self.shortest = min([window, *(len(words) for _, words in coded)])
        self._mark(coded)

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the runs that reach ``target`` from ``state`` and its suffixes."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.step[state]:
            return self._split(state, word, self.step[state][word])
        new = self._new(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state][word])
        return new

    def _mark(self, coded: list[tuple[str, list[int]]]) -> None:
        """Name the items of every window, at the state where a match of that length lies."""
        n = len(self.length)
        self.full = [-1] * n
        self.whole = [-1] * n
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        order = np.argsort(self.length, kind="stable").tolist()[1:]
        for s in order:
            if self.length[s] >= self.window:
                up = self.link[s]
                self.full[s] = self.full[up] if self.length[up] >= self.window else s
        for name, words in coded:
            state = 0
            for i, w in enumerate(words, 1):
                state = self.step[state][w]
                if i >= self.window:
                    self.holders.setdefault(self.full[state], set()).add(name)
            if len(words) < self.window:
                self.short.setdefault(state, (len(words), set()))[1].add(name)
        for s in order:
            self.whole[s] = s if s in self.short else self.whole[self.link[s]]

    def matches(self, words: list[bytes]) -> tuple[list[int], list[int], set[str]]:
        """Spans of ``words`` (starts, exclusive ends) that windows cover, and the items they come from."""
        starts: list[int] = []
        ends: list[int] = []
        items: set[str] = set()
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if last - first >= self.shortest:
                self._scan(codes[first:last].tolist(), first, starts, ends, items)
        return starts, ends, items

    def _scan(self, codes: list[int], at: int, starts: list[int], ends: list[int], items: set[str]) -> None:
        step, link, length, window = self.step, self.link, self.length, self.window
        state = matched = 0
        for at, word in enumerate(codes, at + 1):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched < self.shortest:
                continue
            covered = 0
            if matched >= window:
                covered = matched
                items |= self.holders[self.full[state]]
            part = self.whole[state]
            while part > 0:
                size, names = self.short[part]
                if size <= matched:
                    covered = max(covered, size)
                    items |= names
                part = self.whole[self.link[part]]
            if covered:
                start = at - covered
                while starts and starts[-1] >= start:
                    starts.pop()
                    ends.pop()
                if starts and ends[-1] >= start:
                    ends[-1] = at
                else:
                    starts.append(start)
                    ends.append(at)


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata of at most ``MAX_ITEM_WORDS`` words (one item at least) over ``item_id, text``."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for name, text in rows.toLocalIterator():
        words = words_of(bytes(text or b""))
        if block and size + len(words) > MAX_ITEM_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield ItemAutomaton(block, window)


def _union(a: tuple[list[int], list[int]], b: tuple[list[int], list[int]]) -> tuple[list[int], list[int]]:
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted([*zip(*a, strict=True), *zip(*b, strict=True)]):
        if starts and ends[-1] >= start:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _overlap(text: Column, before: Column, automaton) -> Column:
    @F.arrow_udf(OVERLAP)
    def of(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts, before, strict=True):
            words = words_of(text.as_py())
            starts, ends, items = automaton.value.matches(words)
            if old := old.as_py():
                starts, ends = _union((starts, ends), (old["starts"], old["ends"]))
                items = items.union(old["items"])
            rows.append({"n_words": len(words), "starts": starts, "ends": ends, "items": sorted(items)})
        kinds = pa.list_(pa.int32())
        return pa.array(rows, pa.struct({"n_words": pa.int32(), "starts": kinds, "ends": kinds, "items": pa.list_(pa.string())}))

    return of(text, before)


def with_overlap(docs: DataFrame, items: DataFrame, column: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``column`` on how ``text`` overlaps ``items`` (``item_id, text``).

    It holds the number of words, the word positions (``starts``, exclusive ``ends``) of the
    spans that windows of items cover, and the ids of those items as sorted strings. Null and
    empty texts have no words; items without words match nothing.
    """
    found = F.lit(None).cast(OVERLAP)
    for k, automaton in enumerate(_automata(items, window)):
        if k:
            docs = checkpointed(docs)
            found = F.col(column)
        text = docs["text"].cast("binary")
        docs = docs.withColumn(column, _overlap(text, found, docs.sparkSession.sparkContext.broadcast(automaton)))
    return docs


def _matching_words(overlap: Column) -> Column:
    return F.aggregate(
        F.arrays_zip(overlap["starts"], overlap["ends"]), F.lit(0), lambda n, x: n + x["ends"] - x["starts"]
    )


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
    kept = []
    for text, overlap in zip(texts, overlaps, strict=True):
        if (raw := text.as_py()) is not None:
            found = overlap.as_py()
            words = [m.span() for m in RUN.finditer(raw.translate(WORD_BYTES))]
            edges = [0]
            for start, end in zip(found["starts"], found["ends"], strict=True):
                edges += words[start][0], words[end - 1][1]
            edges.append(len(raw))
            raw = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
        kept.append(raw)
    return pa.array(kept, pa.string())


def remove_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """``docs`` without the spans that overlap ``items``, and without documents made up of them.

    A document goes if more than ``max_coverage`` of its words match. Others lose their
    matching spans from ``text`` and keep everything else; clean rows stay as they are.
    """
    name = unused_name(docs, "overlap")
    found = with_overlap(docs, items, name, window)
    hits, overlap = _matching_words(F.col(name)), F.col(name)
    found = found.where((hits == 0) | (hits <= max_coverage * overlap["n_words"]))
    touched = F.size(overlap["starts"]) > 0
    cleaned = _without_spans(F.when(touched, F.col("text").cast("binary")), F.when(touched, overlap))
    return found.withColumn("text", F.when(touched, cleaned).otherwise(F.col("text"))).drop(name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_overlap(documents, read_table(spark, data_dir, "benchmark"), "r").select("doc_id", "r")
    hits = _matching_words(F.col("r"))
    return found.select(
        "doc_id",
        F.col("r.n_words").cast("long").alias("n_words"),
        hits.cast("long").alias("n_hit"),
        F.size("r.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "r.items"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
