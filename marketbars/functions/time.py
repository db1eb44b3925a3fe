"""Time conversions that never depend on the session time zone.

Bars carry zone-less (UTC wall clock) timestamps and UTC calendar dates.  The
expressions here use ``TIMESTAMP_NTZ`` arithmetic only, so a session set to
another zone gives the same dates and period starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESPANS = ("minute", "hour", "day", "week", "month", "quarter", "year")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _known_ms(col: Column | str) -> Column:
    """Milliseconds within the years 1 to 9999; null for instants beyond."""
    return F.when(_c(col).between(-62_135_596_800_000, 253_402_300_799_999), _c(col))


def epoch_ms_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to the zone-less UTC instant they denote."""
    return F.timestamp_add("MILLISECOND", _known_ms(col), epoch_ntz())


def epoch_ms_to_date(col: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar date of that instant."""
    # floor division keeps instants before 1970 on the right day
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(_known_ms(col) / F.lit(86_400_000)).cast("int"))


def period_start(ts: Column | str, timespan: str) -> Column:
    """Start of the UTC period (minute, hour, day, week from Monday, month,
    quarter, year) holding a zone-less timestamp, as ``TIMESTAMP_NTZ``."""
    c = _c(ts)
    day = c.cast("date")
    midnight = day.cast("timestamp_ntz")
    if timespan == "minute":
        return F.timestamp_add("MINUTE", F.hour(c) * 60 + F.minute(c), midnight)
    if timespan == "hour":
        return F.timestamp_add("HOUR", F.hour(c), midnight)
    if timespan == "day":
        return midnight
    if timespan == "week":
        # dayofweek: Sunday=1 .. Saturday=7; weeks start on Monday
        return F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")
    if timespan in ("month", "quarter", "year"):
        return F.trunc(day, timespan).cast("timestamp_ntz")
    raise ValueError(f"unknown timespan {timespan!r}; expected one of {TIMESPANS}")


def run_window_columns(run_date: Column | str, lookback_days: int = 8) -> dict[str, Column]:
    """Inclusive request window ``[run_date - lookback, run_date]`` as dates and text."""
    r = _c(run_date)
    start = F.date_sub(r, lookback_days)
    return {
        "window_from": start,
        "window_to": r,
        "from_text": F.date_format(start, "yyyy-MM-dd"),
        "to_text": F.date_format(r, "yyyy-MM-dd"),
    }
