"""Shared measures and rounding rules of the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def efficiency(running="running_time", duration="job_duration") -> Column:
    """Running time over job duration when the duration is positive, else 0.

    A NULL duration gives 0; a NULL running time with a positive duration
    gives NULL, which means skip.  Values above 1 are kept.
    """
    d = _c(duration)
    return F.when(d > 0, _c(running) / d).otherwise(F.lit(0.0))


def round_half_up(col, places: int) -> Column:
    """``floor(x * 10^places + 0.5) / 10^places`` - the same in every engine,
    unlike ``round`` whose ties depend on the engine."""
    scale = 10**places
    return F.floor(_c(col) * scale + 0.5) / scale


def r1(col) -> Column:
    return round_half_up(col, 1)


def r2(col) -> Column:
    return round_half_up(col, 2)


def ts_literal(value) -> Column:
    """A constant ``timestamp_ntz`` from a string or ``datetime``."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def cutoff(as_of, days: float) -> Column:
    """``as_of - days`` as a folded constant, so the filter reaches the scan."""
    return ts_literal(as_datetime(as_of) - _dt.timedelta(days=days))


def wall_clock_trunc(unit: str, col) -> Column:
    """Truncate a time without zone to ``unit`` as written on the clock.

    ``date_trunc`` returns a zoned timestamp; casting back keeps the result
    a wall-clock time in any session time zone.
    """
    return F.date_trunc(unit, _c(col)).cast("timestamp_ntz")


DAY_MICROS = 86_400_000_000


def wall_micros(col) -> Column:
    """Microseconds from 1970-01-01 00:00 to a time without zone, as a long, in any session time zone."""
    ts = _c(col)
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    return F.unix_date(F.to_date(ts)).cast("long") * DAY_MICROS + (seconds * 1_000_000).cast("long")
