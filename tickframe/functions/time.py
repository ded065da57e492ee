"""Time bucketing on UTC microsecond instants.

Bars are anchored to the hour: minute m of an hour falls in the bar starting
at ``hour + floor(m / W) * W``. For widths that do not divide 60 the last bar
of an hour is short of trades but still ``W`` minutes long, overlapping the
next hour's first bar. Everything is integer arithmetic on epoch microseconds,
which stays inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_us(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (also before 1970), in exact long arithmetic."""
    return us - F.pmod(us, F.lit(step_us))


def bar_start_us(ts: Column | str, minutes: int) -> Column:
    us = epoch_us(ts)
    hour = floor_us(us, MICROS_PER_HOUR)
    return hour + floor_us(floor_us(us - hour, MICROS_PER_MINUTE), minutes * MICROS_PER_MINUTE)


def bar_start(ts: Column | str, minutes: int) -> Column:
    """Start of the hour-anchored bar of width ``minutes`` holding ``ts``."""
    return F.timestamp_micros(bar_start_us(ts, minutes))


def ceil_hour(ts: Column | str) -> Column:
    """Round up to a whole hour; whole hours stay unchanged."""
    us = epoch_us(ts)
    return F.timestamp_micros(-floor_us(-us, MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.timestamp_micros(floor_us(epoch_us(ts), MICROS_PER_DAY)))


def as_instant(value: datetime | str) -> datetime:
    """A parameter instant as an aware UTC datetime (naive values are read as UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_lit(value: datetime | str) -> Column:
    """A literal timestamp column for a parameter instant."""
    return F.timestamp_micros(F.lit(instant_us(value)))


def instant_us(value: datetime | str) -> int:
    return (as_instant(value) - _EPOCH) // timedelta(microseconds=1)


def at_or_after(col: str, us: int) -> Column:
    """``col >= instant`` with the instant as a literal, so Parquet scans can skip row groups."""
    return F.col(col) >= F.timestamp_micros(F.lit(us))


def before(col: str, us: int) -> Column:
    return F.col(col) < F.timestamp_micros(F.lit(us))


def at_or_before(col: str, us: int) -> Column:
    return F.col(col) <= F.timestamp_micros(F.lit(us))


def timestamp_from(number: Column, micros_each: int) -> Column:
    """``number`` units of ``micros_each`` microseconds since 1970 as a timestamp; NULL beyond the years 1 to 9999."""
    us = F.try_multiply(number, F.lit(micros_each)).try_cast("bigint")
    return F.when(us.between(-62_135_596_800_000_000, 253_402_300_799_999_999), F.timestamp_micros(us))
