"""Time arithmetic on columns: epoch milliseconds, flooring, zones, windows.

Flooring is done on epoch microseconds, so results do not depend on the
session time zone; windows are epoch-aligned and half-open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(_c(ms))


def ts_to_millis(ts: Column | str) -> Column:
    return F.unix_millis(_c(ts))


def floor_ts(ts: Column | str, seconds: float) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` (whole microseconds) since the epoch."""
    step = int(round(seconds * 1_000_000))
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def window_start(ts: Column | str, seconds: int) -> Column:
    return floor_ts(ts, seconds)


def window_end(ts: Column | str, seconds: int) -> Column:
    return plus_seconds(floor_ts(ts, seconds), seconds)


def plus_seconds(ts: Column | str, seconds: float) -> Column:
    """Shift a timestamp by a fixed number of seconds (may be negative)."""
    return F.timestamp_micros(F.unix_micros(_c(ts)) + F.lit(int(round(seconds * 1_000_000))))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant, as TIMESTAMP_NTZ.

    Assumes a UTC session (``eventide.session.use_utc``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts).cast("timestamp_ntz"))
