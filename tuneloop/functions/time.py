"""Time helpers. Every clock read is replaced by an explicit ``as_of``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, date or datetime (taken as UTC wall time)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def days_before(value, days: int) -> Column:
    """``value`` minus a whole number of days, keeping the time of day."""
    return ts_lit(value) - F.make_dt_interval(days=F.lit(int(days)))


def days_after(value, days: int) -> Column:
    return ts_lit(value) + F.make_dt_interval(days=F.lit(int(days)))


def floor_minutes(col: Column, minutes: int) -> Column:
    """Floor a timestamp to a ``minutes`` boundary counted from midnight."""
    return F.window(col, f"{int(minutes)} minutes").start.cast("timestamp_ntz")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def epoch_hours(col: Column) -> Column:
    return F.timestamp_diff("HOUR", F.expr(_EPOCH), col)


def ntz_to_instant(col: Column) -> Column:
    """Read a UTC wall time as an instant (``timestamp``), whatever the session time zone."""
    return F.timestamp_micros(epoch_micros(col))


def instant_to_ntz(col: Column) -> Column:
    """The UTC wall time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH))


def whole_intervals(start, end, minutes: int = 15) -> tuple[Column, Column]:
    """The window ``[start, end)`` widened to whole intervals of ``minutes``."""
    step = int(minutes) * 60_000_000
    low = F.floor(epoch_micros(ts_lit(start)) / step) * step
    high = F.ceil(epoch_micros(ts_lit(end)) / step) * step
    return tuple(F.timestamp_add("MICROSECOND", x, F.expr(_EPOCH)) for x in (low, high))
