"""Local wall-clock times (``timestamp_ntz``) as text, as seconds and as instants, whatever zone the session is set to.

Casts between ``timestamp_ntz`` and ``timestamp`` go through the session's time zone, where an hour is missing or doubled
when clocks change. These expressions read every wall-clock time as if it were UTC, so they keep order and distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def to_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with a fraction if there is one."""
    return ts.cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, exact to the microsecond."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def to_seconds(ts: Column) -> Column:
    """Seconds since the start of 1970, exact to the microsecond."""
    return seconds_between(F.expr(EPOCH), ts)


def to_instant(ts: Column) -> Column:
    """The instant at which clocks in UTC show ``ts``, for watermarks, which need a ``timestamp``."""
    return F.timestamp_seconds(to_seconds(ts))


def from_seconds(seconds: Column) -> Column:
    """The wall-clock time so many whole seconds after the start of 1970."""
    return F.expr(EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def window_starts(ts: Column, size: str, slide: str | None = None) -> Column:
    """The starts of all windows of length ``size`` that hold ``ts``; a new one begins every ``slide``, aligned to 1970."""
    def length(interval: str) -> Column:
        return F.expr(f"INTERVAL {interval}").cast("interval second").cast("long")

    width, step = length(size), length(slide or size)
    at = F.floor(to_seconds(ts))
    last = at - F.pmod(at, step)
    starts = F.transform(F.sequence(F.lit(0), F.floor((width - 1) / step)), lambda i: last - i * step)
    return F.transform(F.filter(starts, lambda start: start + width > at), from_seconds)
