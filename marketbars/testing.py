"""Helpers to compare job results with reference results as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter


def normalize_value(v, digits: int = 10):
    """A hashable, engine-neutral form of one cell (floats to ``digits``
    significant digits, NaN as 'nan', dates and times as ISO text)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize_value(x, digits)) for k, x in v.items()))
    return v


def row_multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(normalize_value(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def diff_rows(left, right, digits: int = 10, show: int = 5, rel: float = 1e-9) -> str:
    """Empty string when equal as multisets (floats within ``rel``), else a
    short description of the rows found on one side only."""
    a, b = row_multiset(left, digits), row_multiset(right, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    if sum(only_a.values()) == sum(only_b.values()):
        # pair leftovers by a coarse rounding and accept small float differences
        coarse_a = sorted(only_a.elements(), key=lambda r: _sort_key(normalize_value(r, 6)))
        coarse_b = sorted(only_b.elements(), key=lambda r: _sort_key(normalize_value(r, 6)))
        if all(_close(x, y, rel) for x, y in zip(coarse_a, coarse_b)):
            return ""
    lines = [f"rows {sum(a.values())} vs {sum(b.values())}; "
             f"{sum(only_a.values())} only left, {sum(only_b.values())} only right"]
    lines += ["  left : " + repr(r) for r in list(only_a)[:show]]
    lines += ["  right: " + repr(r) for r in list(only_b)[:show]]
    return "\n".join(lines)
