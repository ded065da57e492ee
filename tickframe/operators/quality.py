"""Data-quality and freshness reports over the stored and curated tables.

Reports are DataFrames. One-row reports come from a single global aggregate
over a tagged union of their inputs, so they always yield exactly one row,
also for empty tables, and need no join of scalar subqueries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.decimals import units, vwap_from_sums
from tickframe.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, at_or_after, bar_start, before, ceil_hour, epoch_us,
    floor_us, instant_us, utc_date,
)
from tickframe.operators.bars import bar_aggregates, trade_order
from tickframe.schemas import PRICE, VOLUME


def pending_news(news: DataFrame, reactions: DataFrame) -> DataFrame:
    """Stored articles without a reaction row; NULL news ids match nothing."""
    done = reactions.select(F.col("news_id").alias("article_id")).where(F.col("article_id").isNotNull())
    return news.join(done, "article_id", "left_anti").select(
        F.col("article_id").alias("news_id"), "symbol", "published_at")


def orphan_reactions(reactions: DataFrame, news: DataFrame) -> DataFrame:
    """Reaction rows whose news_id is NULL or names no stored article; every copy is returned."""
    ids = news.select(F.col("article_id").alias("_aid")).distinct()
    return reactions.join(ids, reactions["news_id"] == ids["_aid"], "left_anti")


def quality_report(trades: DataFrame, news: DataFrame, bars: DataFrame, reactions: DataFrame,
                   as_of: datetime | str) -> DataFrame:
    """Recent trades and news, bar count, reaction coverage and the overall verdict, in one row."""
    trade_cut = instant_us(as_of) - MICROS_PER_DAY
    news_cut = instant_us(as_of) - 2 * MICROS_PER_DAY
    tagged = (
        trades.where(at_or_after("trade_timestamp", trade_cut))
        .select(F.lit("t").alias("k"), F.col("trade_timestamp").alias("ts"))
        .unionByName(news.select(F.lit("n").alias("k"), F.col("published_at").alias("ts")))
        .unionByName(bars.select(F.lit("b").alias("k"), F.lit(None).cast("timestamp").alias("ts")))
        .unionByName(reactions.select(F.lit("r").alias("k"), F.lit(None).cast("timestamp").alias("ts")))
    )
    recent_t = (F.col("k") == "t") & (epoch_us("ts") >= trade_cut)
    recent_n = (F.col("k") == "n") & (epoch_us("ts") >= news_cut)
    agg = tagged.agg(
        F.count(F.when(recent_t, 1)).alias("recent_trade_count"),
        F.max(F.when(recent_t, F.col("ts"))).alias("latest_trade"),
        F.count(F.when(recent_n, 1)).alias("recent_news_count"),
        F.max(F.when(recent_n, F.col("ts"))).alias("latest_news"),
        F.count(F.when(F.col("k") == "b", 1)).alias("summary_count"),
        F.count(F.when(F.col("k") == "r", 1)).alias("_reactions"),
        F.count(F.when(F.col("k") == "n", 1)).alias("_articles"),
    )
    return agg.select(
        "recent_trade_count", "latest_trade", "recent_news_count", "latest_news", "summary_count",
        F.when(F.col("_articles") > 0, F.col("_reactions").cast("double") / F.col("_articles").cast("double") * 100.0)
        .otherwise(F.lit(0.0)).alias("window_coverage_pct"),
        ((F.col("recent_trade_count") > 0) & (F.col("recent_news_count") > 0)).alias("checks_passed"),
    )


def ingestion_health(trades: DataFrame, as_of: datetime | str, stale_minutes: int = 10) -> DataFrame:
    """Whether trades are still being stored: counts and latest times since ``as_of - stale_minutes``."""
    cut = instant_us(as_of) - stale_minutes * MICROS_PER_MINUTE
    # One pass over two columns: the whole-table maximum needs every row anyway.
    recent = F.col("ingested_at") >= F.timestamp_micros(F.lit(cut))
    agg = trades.agg(
        F.count(F.when(recent, 1)).alias("recent_count"),
        F.max(F.when(recent, F.col("trade_timestamp"))).alias("latest_trade"),
        F.max(F.when(recent, F.col("ingested_at"))).alias("latest_ingested"),
        F.max("trade_timestamp").alias("last_known_trade"),
    )
    return agg.withColumn("is_stale", F.col("recent_count") == 0)


def missing_symbols(watchlist: DataFrame, trades: DataFrame, as_of: datetime | str) -> DataFrame:
    """Watchlist symbols without a trade in the day before ``as_of``, with their last trade before it."""
    end = instant_us(as_of)
    earlier = trades.where(before("trade_timestamp", end)).groupBy("symbol").agg(
        F.max("trade_timestamp").alias("last_trade"),
        F.count(F.when(epoch_us("trade_timestamp") >= end - MICROS_PER_DAY, 1)).alias("_recent"))
    joined = watchlist.select("symbol", "symbol_rank").join(earlier, "symbol", "left")
    return joined.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select("symbol", "symbol_rank", "last_trade")


def ingestion_gaps(spark: SparkSession, trades: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Epoch-aligned windows of ``gap_minutes`` between the first and last storage time with nothing stored.

    The window ids come from ``spark.range`` between the two bounds (read with
    one small aggregate), so the calendar of windows is generated in parallel
    and anti-joined with the occupied ones.
    """
    width = gap_minutes * MICROS_PER_MINUTE
    stored = trades.where(F.col("ingested_at").isNotNull()).select(
        F.floor(epoch_us("ingested_at") / F.lit(width)).cast("long").alias("id"))
    bounds = stored.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp")
    calendar = spark.range(bounds["lo"], bounds["hi"] + 1)
    empty = calendar.join(stored.distinct(), "id", "left_anti")
    return empty.select(
        F.timestamp_micros(F.col("id") * F.lit(width)).alias("window_start"),
        F.timestamp_micros((F.col("id") + 1) * F.lit(width)).alias("window_end"))


def late_trades_missed(trades: DataFrame, lookback_hours: int = 2, bar_minutes: int = 5) -> DataFrame:
    """Trades stored too late for any hourly refresh with its lookback to count them, per symbol and bar."""
    cutoff_us = epoch_us(ceil_hour("ingested_at")) - F.lit(lookback_hours * MICROS_PER_HOUR)
    missed = trades.where(F.col("ingested_at").isNotNull() & (epoch_us("trade_timestamp") < cutoff_us))
    return missed.groupBy("symbol", bar_start("trade_timestamp", bar_minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("missed_trades"), F.sum("volume").cast(VOLUME).alias("missed_volume"))


def ingest_latency_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate ingestion delay percentiles (ms) per symbol and hour of trade time.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot symbol-hour needs no more memory than a quiet one; its
    answers are values of the group with rank error at most n / accuracy.
    """
    lat = (epoch_us("ingested_at") - epoch_us("trade_timestamp")).cast("double") / F.lit(1000.0)
    rows = trades.where(F.col("ingested_at").isNotNull()).select(
        "symbol", F.date_trunc("hour", "trade_timestamp").alias("hour"), lat.alias("latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("symbol", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol", "hour", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"))


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Trade count, exact mean volume and approximate volume percentiles per symbol."""
    q = F.percentile_approx(F.col("volume").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(units("volume")).alias("_vu"), q.alias("_q"))
    mean = (F.col("_vu").cast(T.DecimalType(38, 0)) / F.col("n").cast(T.DecimalType(38, 0))).cast("double") / F.lit(1e4)
    return agg.select("symbol", "n", mean.alias("mean_volume"), F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def news_freshness(news: DataFrame, late_after_s: int = 1800, accuracy: int = 10000) -> DataFrame:
    """Delay from publication to storage per source: count, late share and approximate percentiles."""
    delay = (epoch_us("ingested_at") - epoch_us("published_at")).cast("double") / F.lit(1e6)
    rows = news.where(F.col("ingested_at").isNotNull()).select("source", delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.95], accuracy)
    agg = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("delay_s") > late_after_s, 1)).alias("_late"), q.alias("_q"))
    return agg.select("source", "n", (F.col("_late") / F.col("n")).cast("double").alias("late_share"),
                      F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))


# Steps of time in which trades can be summed up before they meet bars: hours, five minutes, minutes and so on.
_STEPS_US = (60 * MICROS_PER_MINUTE, 5 * MICROS_PER_MINUTE, MICROS_PER_MINUTE, 1_000_000, 1_000, 1)


def stale_bars(history: DataFrame, trades: DataFrame) -> DataFrame:
    """Stored bars that differ from a recomputation over the trades of their own interval.

    Stored bars are unique by (symbol, window_start, window_end). Trades are
    first summed up in the widest steps of time that no stored bar begins or
    ends within (whole bars, if all have the usual length), which combines
    them before any shuffle. Each bar is then matched to its steps with an
    equi-join on (symbol, time bucket) plus its exact range, buckets being as
    wide as the widest stored bar; the trade scan is limited to the stored
    bars' time span by literal bounds that reach the Parquet reader.
    """
    keys = ["symbol", "window_start", "window_end"]
    rows = history.withColumns({"_s": epoch_us("window_start"), "_e": epoch_us("window_end")})
    span = rows.agg(F.max(F.col("_e") - F.col("_s")).alias("w"), F.min("_s").alias("lo"), F.max("_e").alias("hi"),
                    *[F.bool_and((F.col("_s") % s == 0) & (F.col("_e") % s == 0)).alias(str(s)) for s in _STEPS_US]).first()
    width = max(int(span["w"] or 1), 1)
    step = next(s for s in _STEPS_US if span[str(s)] is not False)
    lo, hi = span["lo"], span["hi"]
    t = trades
    if lo is not None:
        t = trades.where(at_or_after("trade_timestamp", lo) & before("trade_timestamp", hi))
    t = t.groupBy(F.col("symbol").alias("_tsym"), floor_us(epoch_us("trade_timestamp"), step).alias("_us")).agg(
        F.min(trade_order()).alias("_first"), F.max(trade_order()).alias("_last"), *bar_aggregates("_"))
    t = t.withColumn("_b", F.floor(F.col("_us") / F.lit(width)).cast("long"))
    spans = rows.select(*keys, "_s", "_e").withColumn(
        "_b", F.explode(F.sequence(F.floor(F.col("_s") / F.lit(width)).cast("long"),
                                   F.floor((F.col("_e") - 1) / F.lit(width)).cast("long"))))
    pairs = spans.join(t, (spans["symbol"] == t["_tsym"]) & (spans["_b"] == t["_b"])
                       & (t["_us"] >= spans["_s"]) & (t["_us"] < spans["_e"]))
    fresh = pairs.groupBy(*keys).agg(
        F.min("_first")["price"].cast(PRICE).alias("fresh_open_price"),
        F.max("_last")["price"].cast(PRICE).alias("fresh_close_price"),
        F.max("_high_price").cast(PRICE).alias("fresh_high_price"),
        F.min("_low_price").cast(PRICE).alias("fresh_low_price"),
        F.sum("_total_volume").cast(VOLUME).alias("fresh_total_volume"),
        F.sum("_trade_count").alias("fresh_trade_count"),
        vwap_from_sums(F.sum("__notional_u"), F.sum("__volume_u")).alias("fresh_vwap"))
    both = rows.join(fresh, keys, "left").withColumn(
        "fresh_trade_count", F.coalesce(F.col("fresh_trade_count"), F.lit(0).cast("long")))
    compared = ["open_price", "close_price", "high_price", "low_price", "total_volume", "trade_count", "vwap"]
    differs = None
    for c in compared:
        d = ~F.col(c).eqNullSafe(F.col("fresh_" + c))
        differs = d if differs is None else differs | d
    return both.where(differs).select(
        "symbol", "window_start", F.col("trade_count").alias("stored_trade_count"), "fresh_trade_count",
        F.col("vwap").alias("stored_vwap"), "fresh_vwap")


def history_reconciliation(daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Each stored daily row against the sums of the stored bars of the same symbol and UTC day."""
    per_day = bars.groupBy("symbol", utc_date("window_start").alias("event_date")).agg(
        F.sum("trade_count").alias("_c"), F.sum("total_volume").alias("_v"))
    joined = daily.select("symbol", "event_date", "trade_count", "total_volume").join(
        per_day, ["symbol", "event_date"], "left")
    bar_count = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    bar_volume = F.coalesce(F.col("_v"), F.lit(0)).cast(VOLUME)
    return joined.select(
        "symbol", "event_date", "trade_count", bar_count.alias("bar_trade_count"), "total_volume",
        bar_volume.alias("bar_volume"),
        F.coalesce((F.col("trade_count") == bar_count) & (F.col("total_volume") == bar_volume), F.lit(False)).alias("matches"))

