"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def _norm(v, float_digits: int | None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if float_digits is None else float(f"{v:.{float_digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), float_digits)
    return v


def row_multiset(rows: Iterable[Sequence], float_digits: int | None = None) -> Counter:
    """Rows as a multiset of normalised tuples; floats optionally cut to significant digits."""
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], float_digits: int | None = None):
    """(only_left, only_right) multisets of rows that differ."""
    a, b = row_multiset(left, float_digits), row_multiset(right, float_digits)
    return a - b, b - a
