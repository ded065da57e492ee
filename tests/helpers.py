"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

MARKET_TABLES = ["watchlist", "trade_frames", "trade_ticks", "trade_landings", "news_responses", "news_articles",
                 "reaction_history", "bar_history", "daily_history"]


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str, tables=MARKET_TABLES):
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{os.environ.get("ORACLE_TZ", "UTC")}'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def assert_same_rows(spark_df, cols, expected_rows):
    """Equal rows in any order; floats may differ by rounding."""
    got = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    g, e = norm_rows(got), norm_rows(expected_rows)
    missing, extra = list((e - g).elements()), list((g - e).elements())
    for row in list(missing):
        if twin := next((x for x in extra if _same(x, row)), None):
            missing.remove(row)
            extra.remove(twin)
    assert not missing and not extra, f"missing={missing[:3]} extra={extra[:3]} (counts {len(got)} vs {len(expected_rows)})"
