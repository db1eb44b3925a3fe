"""Value-level helpers: validity of prints, rounding, NaN-aware equality, HTML text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away_to_long(col: Column | str) -> Column:
    """Round a double half away from zero and convert to BIGINT.

    NaN, infinities and out-of-range values become null instead of failing the
    task (``try_cast``), which keeps a single bad number from aborting a load.
    """
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("bigint")).otherwise(
        F.round(c, 0).try_cast("bigint"))


def is_nan_or_null(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | F.isnan(c)


def is_valid_print(price: Column | str = "price", size: Column | str = "size") -> Column:
    """A trade print counts when its price is a positive number and its size positive."""
    p, s = _c(price), _c(size)
    return (p.isNotNull() & ~F.isnan(p) & (p > 0) & s.isNotNull() & (s > 0))


# Characters escaped in HTML cell text, as (character, entity) pairs.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def html_escape(col: Column | str) -> Column:
    """Escape text for an HTML cell (ampersand first so entities stay intact)."""
    c = _c(col)
    for char, entity in HTML_ESCAPES:
        c = F.replace(c, F.lit(char), F.lit(entity))
    return c
