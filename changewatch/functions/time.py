"""Time arithmetic on UTC ``timestamp_ntz`` columns.

Durations are whole seconds between times that are each cut to the second
first, so 00:00:00.9 to 00:00:01.1 counts as one second: the count of second
boundaries crossed. Spark's own ``timestampdiff`` would give 0 there.
All helpers are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ts_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session and Python zones."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01, the time cut to the second (times after 1970)."""
    return F.timestamp_diff("SECOND", ts_lit(_EPOCH), _col(c))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, each cut to the second; NULL if either is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def fractional_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond fractions, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def shift_seconds(c: Column | str, seconds: int | float) -> Column:
    """``c`` moved by ``seconds`` (negative moves back), keeping ``timestamp_ntz``."""
    micros = int(round(seconds * 1_000_000))
    return F.timestamp_add("MICROSECOND", F.lit(micros), _col(c))


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    """Parse an ISO time string, or pass a datetime through."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
