"""Small row filters and stamps shared by the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.joins import bounded_broadcast
from tickframe.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, at_or_after, instant_lit, instant_us


def for_symbols(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose symbol is on the watchlist (exact match); the list is broadcast after a size check."""
    symbols = bounded_broadcast(watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct())
    return df.join(symbols, "symbol", "left_semi")


def lookback_cutoff_us(as_of: datetime | str, minutes: int, align_minutes: int | None = None) -> int:
    """``as_of - minutes``, floored to an hour-anchored bucket of ``align_minutes`` (a day for 1440)."""
    cut = instant_us(as_of) - minutes * MICROS_PER_MINUTE
    if not align_minutes:
        return cut
    if align_minutes >= 24 * 60:
        return (cut // MICROS_PER_DAY) * MICROS_PER_DAY
    hour = (cut // MICROS_PER_HOUR) * MICROS_PER_HOUR
    minute = (cut - hour) // MICROS_PER_MINUTE
    return hour + (minute // align_minutes) * align_minutes * MICROS_PER_MINUTE


def lookback(df: DataFrame, col: str, as_of: datetime | str, minutes: int, align_minutes: int | None = None) -> DataFrame:
    """Rows with ``col`` at or after the cutoff, with no upper bound; the bound reaches the Parquet scan."""
    return df.where(at_or_after(col, lookback_cutoff_us(as_of, minutes, align_minutes)))


def stamp(df: DataFrame, col: str, as_of: datetime | str) -> DataFrame:
    """Add an ``ingested_at`` or ``created_at`` column holding the run's instant."""
    return df.withColumn(col, instant_lit(as_of))
