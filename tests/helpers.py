"""Comparison helpers for DataFrames against reference rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(got, expected, rel=1e-7) -> str | None:
    """None when the two row multisets agree (floats within a relative tolerance)."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if not (x is None and y is None):
                    return f"{ra} vs {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if abs(float(x) - float(y)) > rel * max(1.0, abs(float(x)), abs(float(y))):
                    return f"{ra} vs {rb}"
            elif x != y:
                return f"{ra} vs {rb}"
    return None
