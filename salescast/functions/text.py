"""Column helpers for shop and category names.

All helpers are built-in Spark expressions (JVM-side, inside whole-stage codegen); the
regular expressions use Unicode classes so Cyrillic letters survive.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mall-type keywords found in shop names, checked in this order so that the longer
# keyword wins over the shorter one it contains.
SHOP_TYPE_KEYWORDS = ["мтрц", "трц", "трк", "тц", "тк"]
NO_DATA = "NO_DATA"

# Category-name repairs: (category ids, text, replacement). The default applies only the
# rule for category 32; the full set also repairs the game and blank-media categories.
EFFECTIVE_CATEGORY_REPAIRS = [((32,), "Карты оплаты", "Карты оплаты -")]
ALL_CATEGORY_REPAIRS = [
    ((26, 27, 28, 29, 30, 31), "Игры", "Игры -"),
    ((81, 82), "Чистые", "Чистые -"),
    ((32,), "Карты оплаты", "Карты оплаты -"),
]

_PUNCTUATION = r"(?U)[^\p{L}\p{N}_\s]"
_DIGITS = r"\p{Nd}"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_name(col: Column) -> Column:
    """Lower-case, delete punctuation, then digits, then trim. Inner spaces are kept."""
    lowered = F.lower(col)
    no_punct = F.regexp_replace(lowered, _PUNCTUATION, "")
    no_digits = F.regexp_replace(no_punct, _DIGITS, "")
    return strip_space(no_digits)


def first_token(col: Column, sep: str = " ") -> Column:
    """Text before the first separator, or all of it."""
    return F.substring_index(col, sep, 1)


def classify_keyword(col: Column, keywords: Sequence[str], default: str = NO_DATA) -> Column:
    """The first keyword contained anywhere in the text, else ``default``."""
    out = F.lit(default)
    for kw in reversed(list(keywords)):
        out = F.when(col.contains(kw), F.lit(kw)).otherwise(out)
    return out


def repair_names(
    key: Column, name: Column, rules: Iterable[tuple[Sequence[int], str, str]]
) -> Column:
    """Apply literal text replacements to rows whose key is in each rule's id list."""
    out = name
    for ids, old, new in rules:
        out = F.when(key.isin(list(ids)), F.replace(out, F.lit(old), F.lit(new))).otherwise(out)
    return out


def split_hierarchy(name: Column, sep: str = "-") -> tuple[Column, Column]:
    """(type, subtype): pieces 0 and 1 of the name cut at every separator, both trimmed.

    With no separator the subtype equals the type; later pieces are dropped.
    """
    pieces = F.split(name, sep)
    kind = strip_space(F.get(pieces, 0))
    sub = F.when(F.size(pieces) > 1, strip_space(F.get(pieces, 1))).otherwise(kind)
    return kind, sub
