"""Join helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The count is a cheap action on a small side (a watchlist, a set of window
    sizes); above the bound the planner keeps a shuffle join.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Text, in bytes, that one task takes in for parsing; what it makes of it can be several times larger.
PARSE_TEXT_BYTES = 16 << 20


def spread(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """Hash-repartition ``df`` for CPU-heavy per-row work on the column ``text`` (JSON decoding).

    One file with one row group is read by one task, and text that repeats
    itself is stored far smaller than it is. So the rows go to at least one
    partition per core, and to more where a partition would hold over
    ``PARSE_TEXT_BYTES`` of text; inputs already split as far pass through
    unchanged. Hashing on ``keys`` keeps the split deterministic for task retries.
    """
    if df.isStreaming:
        return df
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-size // PARSE_TEXT_BYTES))
    if df.rdd.getNumPartitions() >= parts:
        return df
    return df.repartition(parts, *keys)


# Rows that one task takes in after a shuffle.
SHUFFLE_ROWS = 1_000_000


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, shuffles of ``spark`` have a partition for every ``SHUFFLE_ROWS`` of ``rows``.

    The number of partitions is otherwise fixed by the session's settings, so
    that a task's share would grow with the tables. It is never lowered.
    """
    setting = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(setting)
    spark.conf.set(setting, max(int(configured), -(-rows // SHUFFLE_ROWS)))
    try:
        yield
    finally:
        spark.conf.set(setting, configured)
