"""Quality rules: plain limits on length and repetition, then distance from a language's usual text.

Every language gets a reference from all its documents that pass the plain limits: how often
each class of characters occurs, and how often each of the language's most common words does.
A document's own two histograms are held against them by Jensen-Shannon distance, the square
root of the divergence in bits, from 0 to 1. The language whose common words fit best counts,
so documents need no language label. Short texts differ by chance, so a histogram is judged
only from a least length on, and the limit is wider for few words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType
from pyspark.sql.window import Window

from salescast.llm.common import checkpointed, read_table, unused_name

#: Fewer words than this fail, and so does a larger share of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
#: Most common words of a language whose shares are compared.
COMMON_WORDS = 100
#: Characters and words from which on a histogram is judged.
CHARS_FROM, WORDS_FROM = 200, 50
#: Largest distances for long texts, and what chance adds, divided by the root of the length.
MAX_CHARS_APART, CHARS_CHANCE = 0.25, 1.0
MAX_WORDS_APART, WORDS_CHANCE = 0.36, 1.3
#: Distinct words that a task counts before it hands them on.
WORDS_HELD = 500_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = StructType()
for _name in COUNTS:
    RESULT.add(_name, LongType())
RESULT.add("base_failed", BooleanType()).add("kept", BooleanType())
RESULT.add("language", StringType()).add("chars_apart", DoubleType()).add("words_apart", DoubleType())
RESULT_KIND = pa.struct(
    [(x, pa.int64()) for x in COUNTS]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("language", pa.string())]
    + [("chars_apart", pa.float64()), ("words_apart", pa.float64())]
)


def _character_classes() -> np.ndarray:
    """Class of each UTF-8 byte; bytes inside a character have the last class, which isn't counted."""
    classes = np.full(256, 6)  # signs and control characters
    classes[[ord(c) for c in WHITE]] = 0
    classes[ord("a") : ord("z") + 1] = 1
    classes[ord("A") : ord("Z") + 1] = 2
    classes[ord("0") : ord("9") + 1] = 3
    classes[[ord(c) for c in ".,;:!?'\"()-"]] = 4
    classes[0xC0:] = 5  # first byte of any other character
    classes[0x80:0xC0] = 7
    return classes


CLASSES, N_CLASSES = _character_classes(), 7
#: Bytes that make letters lower case and turn punctuation into spaces.
FOLD = bytes(32 if CLASSES[i] == 4 else i + 32 if CLASSES[i] == 2 else i for i in range(256))


def class_counts(text: bytes) -> np.ndarray:
    """Characters of each class in a UTF-8 text."""
    return np.bincount(CLASSES, np.bincount(np.frombuffer(text, np.uint8), minlength=256), N_CLASSES + 1)[:N_CLASSES]


def plain_counts(text: str, words: list[bytes]) -> tuple[int, ...]:
    """``COUNTS`` of a text whose words are ``words``."""
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def fails_plain_rules(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or n_repeat_words > MAX_REPEATED * n_words


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance between the distributions ``p`` and ``q`` along the last axis."""
    middle = (p + q) / 2

    def from_middle(x: np.ndarray) -> np.ndarray:
        ratio = np.divide(x, middle, out=np.ones(np.broadcast_shapes(x.shape, middle.shape)), where=(x > 0) & (middle > 0))
        return (x * np.log2(ratio)).sum(-1)

    return np.sqrt(np.clip((from_middle(p) + from_middle(q)) / 2, 0, 1))


def folded_words(text: bytes) -> list[bytes]:
    """Words of a text in lower case, without punctuation."""
    return text.translate(FOLD).split()


@dataclass
class References:
    """Usual text of each language; the rows of ``chars`` and ``words`` are shares that add up to one."""

    languages: list[str]
    chars: np.ndarray
    #: Numbers, from 1, of the words that any language has among its common ones.
    numbers: dict[bytes, int]
    #: For each language, the numbers of its common words (0: none), and their shares with that of all others last.
    common: np.ndarray
    words: np.ndarray

    def nearest(self, text: bytes) -> tuple[str | None, float | None, float | None, int]:
        """The best fitting language, the distances of characters and words, and the words compared."""
        words, chars = folded_words(text), class_counts(text)
        if not self.languages or chars.sum() < CHARS_FROM or len(words) < WORDS_FROM:
            return None, None, None, len(words)
        counts = np.bincount([self.numbers.get(w, 0) for w in words], minlength=len(self.numbers) + 1)
        counts[0] = 0
        own = counts[self.common]
        apart = distance(np.column_stack([own, len(words) - own.sum(1)]) / len(words), self.words)
        best = int(apart.argmin())
        return self.languages[best], float(distance(chars / chars.sum(), self.chars[best])), float(apart[best]), len(words)

    def judge(self, text: str | None) -> dict:
        text = text or ""
        data = text.encode()
        counts = plain_counts(text, data.split())
        failed = fails_plain_rules(counts[0], counts[-1])
        language, chars, words, n = self.nearest(data)
        usual = language is None or (
            chars <= MAX_CHARS_APART + CHARS_CHANCE / np.sqrt(len(text)) and words <= MAX_WORDS_APART + WORDS_CHANCE / np.sqrt(n)
        )
        verdict = {"base_failed": failed, "kept": bool(usual and not failed), "language": language}
        return dict(zip(COUNTS, counts, strict=True)) | verdict | {"chars_apart": chars, "words_apart": words}


def _usual_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By language, how often each word occurs (``word``) and the summed shares of each character class."""

    def rows(lang: str, counts: dict[bytes, float], word: bool) -> pa.RecordBatch:
        columns = {"name": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.float64())}
        return pa.record_batch({"lang": pa.array([lang] * len(counts), pa.string()), "word": [word] * len(counts)} | columns)

    words: dict[str, Counter] = {}
    shares: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            text = text.as_py() or ""
            data = text.encode()
            counts = plain_counts(text, data.split())
            if fails_plain_rules(counts[0], counts[-1]):
                continue
            chars = class_counts(data)
            shares[lang] = shares.get(lang, 0) + chars / chars.sum()
            own = words.setdefault(lang, Counter())
            own.update(folded_words(data))
            if len(own) > WORDS_HELD:
                yield rows(lang, words.pop(lang), True)
    for lang, own in words.items():
        yield rows(lang, own, True)
    for lang, own in shares.items():
        yield rows(lang, {str(i).encode(): x for i, x in enumerate(own)}, False)


def learn_references(documents: DataFrame) -> References:
    """References from all ``text`` with a ``lang``; without any, no text can be held against one."""
    counted = documents.where("lang is not null").select("lang", "text").mapInArrow(_usual_text, "lang string, word boolean, name binary, n double")
    counted = checkpointed(counted.groupBy("lang", "word", "name").agg(F.sum("n").alias("n")))
    totals = {(r["lang"], r["word"]): r["n"] for r in counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()}
    common = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "name")
    best = counted.withColumn("rank", F.row_number().over(common)).where(F.col("rank") <= max(COMMON_WORDS, N_CLASSES)).collect()
    languages = sorted({lang for lang, word in totals if word})
    numbers = {name: i for i, name in enumerate(sorted({bytes(r["name"]) for r in best if r["word"]}), 1)}
    found = References(
        languages,
        np.zeros((len(languages), N_CLASSES)),
        numbers,
        np.zeros((len(languages), COMMON_WORDS), np.int64),
        np.zeros((len(languages), COMMON_WORDS + 1)),
    )
    for r in best:
        at, share = languages.index(r["lang"]), r["n"] / totals[r["lang"], r["word"]]
        if not r["word"]:
            found.chars[at, int(r["name"])] = share
        elif r["rank"] <= COMMON_WORDS:
            found.common[at, r["rank"] - 1], found.words[at, r["rank"] - 1] = numbers[bytes(r["name"])], share
    found.words[:, -1] = 1 - found.words.sum(1)
    return found


def with_quality(docs: DataFrame, references: References, column: str) -> DataFrame:
    """``docs`` with a struct ``column``: counts, verdicts, nearest language and both distances of ``text``.

    Null texts count as empty, which fails for its length. Language and distances are null for
    texts too short to judge; those, and all texts if there is no reference, are judged by the
    plain limits alone. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.judge(x.as_py()) for x in texts], RESULT_KIND)

    return docs.withColumn(column, of("text"))


def keep_usual_text(docs: DataFrame, references: References) -> DataFrame:
    """Rows of ``docs`` that pass all quality rules."""
    name = unused_name(docs, "quality")
    return with_quality(docs, references, name).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of every document, held against the languages of all documents."""
    documents = read_table(spark, data_dir, "documents")
    found = with_quality(documents.select("doc_id", "text"), learn_references(documents), "r")
    return found.select("doc_id", "r.*")
