"""Token counts of byte-level BPE tokenizers, by merging alone.

A count is a piece's number of bytes minus the merges that apply to it, so no token ids are
made. Merges are found with a heap of adjacent pairs over a linked list of symbols. Pieces
repeat a lot, so each worker remembers the counts of the ones it saw last.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salescast.llm.common import read_table

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
#: How byte-level tokenizers cut texts into pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space of that pattern; it is narrower than Python's.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it; pieces never reach over the end of one.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Chunks, and pieces, that a worker remembers.
MEMORY = 1 << 19
#: Bits of a symbol number, and of a position, within the integers that the heap orders.
SYMBOL_BITS, POSITION_BITS = 20, 32
SYMBOL, POSITION = (1 << SYMBOL_BITS) - 1, (1 << POSITION_BITS) - 1


class MergeCounter:
    """Counts the tokens of texts; made from a tokenizer file's merges and added tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special: list[str]):
        numbers = {bytes([b]): b for b in range(256)}
        #: Rank and product of each mergeable pair, as one integer with room for a position.
        self.table = {}
        for rank, (a, b) in enumerate(merges):
            made = numbers.setdefault(a + b, len(numbers))
            self.table[numbers[a] << SYMBOL_BITS | numbers[b]] = rank << (POSITION_BITS + SYMBOL_BITS) | made
        if len(numbers) > SYMBOL:
            raise ValueError("the vocabulary has too many symbols")
        self.special = special
        self._prepare()

    @classmethod
    def from_file(cls, path: str) -> MergeCounter:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        byte_of = {c: b for b, c in _printable_bytes().items()}
        merges = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        plain = [tuple(bytes(byte_of[c] for c in part) for part in pair) for pair in merges]
        return cls(plain, [x["content"] for x in spec["added_tokens"]])

    def _prepare(self) -> None:
        self._piece = lru_cache(MEMORY)(self.merged)
        self._chunk = lru_cache(MEMORY)(self._pieces)
        self._split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def __getstate__(self):
        return self.table, self.special

    def __setstate__(self, state):
        self.table, self.special = state
        self._prepare()

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's string inside it is one token."""
        parts = self._split.split(text)
        return len(parts) - 1 + sum(sum(map(self._chunk, CHUNK.findall(part))) for part in parts)

    def _pieces(self, chunk: str) -> int:
        if chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha():
            return self._piece(chunk)
        return sum(map(self._piece, PIECE.findall(chunk)))

    def merged(self, piece: str) -> int:
        """Symbols left after all merges, lowest rank first and then leftmost."""
        symbols = list(piece.encode())
        n = left = len(symbols)
        if n == 1:
            return 1
        pair = self.table.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [m | i << SYMBOL_BITS for i in range(n - 1) if (m := pair(symbols[i] << SYMBOL_BITS | symbols[i + 1]))]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i, made = top >> SYMBOL_BITS & POSITION, top & SYMBOL
            j = after[i]
            if j >= n or symbols[i] < 0:
                continue
            now = pair(symbols[i] << SYMBOL_BITS | symbols[j])
            if not now or now & SYMBOL != made:
                continue
            symbols[i], symbols[j] = made, -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := pair(made << SYMBOL_BITS | symbols[k]):
                    heappush(heap, m | i << SYMBOL_BITS)
            h = before[i]
            if h >= 0 and (m := pair(symbols[h] << SYMBOL_BITS | made)):
                heappush(heap, m | h << SYMBOL_BITS)
        return left


def _printable_bytes() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def with_token_count(docs: DataFrame, column: str, tokenizer_file: str) -> DataFrame:
    """``docs`` with the tokens of ``text`` in ``column``; null and empty texts have none."""
    counter = docs.sparkSession.sparkContext.broadcast(MergeCounter.from_file(tokenizer_file))

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([counter.value.count(x.as_py() or "") for x in texts], pa.int64())

    return docs.withColumn(column, of("text"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 1,024 tokens.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = with_token_count(read_table(spark, data_dir, "documents").select("doc_id", "text"), "n_tokens", path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )
