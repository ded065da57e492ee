"""OHLCV bars and the analytics built on them.

A bar is one symbol over one hour-anchored interval ``[window_start,
window_end)``. Open and close are the prices of the first and last trade by
``(trade_timestamp, price, volume)``, which is a total order once trades are
unique by key, so shuffling the input never changes a bar. ``min_by`` and
``max_by`` keep constant state per group and take part in map-side partial
aggregation, so a hot symbol costs no more than its share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.decimals import notional_units, summed_units, units, vwap_from_sums
from tickframe.functions.time import MICROS_PER_MINUTE, bar_start_us, epoch_us
from tickframe.schemas import PRICE, VOLUME

BAR_COLUMNS = [
    "symbol", "window_start", "window_end", "open_price", "close_price", "high_price",
    "low_price", "total_volume", "trade_count", "vwap",
]


def trade_order():
    """The total order of trades used for first and last: time, then price, then size."""
    return F.struct("trade_timestamp", "price", "volume")


def bar_aggregates(prefix: str = "") -> list:
    order = trade_order()
    return [
        F.min_by("price", order).alias(prefix + "open_price"),
        F.max_by("price", order).alias(prefix + "close_price"),
        F.max("price").alias(prefix + "high_price"),
        F.min("price").alias(prefix + "low_price"),
        F.sum("volume").cast(VOLUME).alias(prefix + "total_volume"),
        F.count(F.lit(1)).alias(prefix + "trade_count"),
        summed_units(F.sum(F.col("price") * F.col("volume")), 8).alias(prefix + "_notional_u"),
        summed_units(F.sum("volume")).alias(prefix + "_volume_u"),
    ]


def _by_bar(trades: DataFrame, bar_minutes: int, *by: str) -> DataFrame:
    return trades.select("symbol", "price", "volume", "trade_timestamp", *by,
                         bar_start_us("trade_timestamp", bar_minutes).alias("_bar_us"))


def bar_sums(trades: DataFrame, bar_minutes: int, by: str) -> DataFrame:
    """Trades summed up per symbol, bar and ``by``, as parts that ``merged_bar_sums`` puts together."""
    return _by_bar(trades, bar_minutes, by).groupBy("symbol", "_bar_us", by).agg(
        *bar_aggregates(), F.min(trade_order()).alias("_first"), F.max(trade_order()).alias("_last"))


def merged_bar_sums(sums: DataFrame) -> DataFrame:
    """One row per symbol and bar from the parts of ``bar_sums``."""
    total = lambda name: F.sum(name).cast(sums.schema[name].dataType).alias(name)
    return sums.groupBy("symbol", "_bar_us").agg(
        F.min_by("open_price", "_first").alias("open_price"), F.max_by("close_price", "_last").alias("close_price"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        *map(total, ["total_volume", "trade_count", "_notional_u", "_volume_u"]))


def trade_summaries(trades: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """One row per symbol and bar holding at least one trade.

    VWAP is exact and rounded half away from zero to four places; it is NULL
    when the bar's volume sums to zero.
    """
    return summaries_of(_by_bar(trades, bar_minutes).groupBy("symbol", "_bar_us").agg(*bar_aggregates()), bar_minutes)


def summaries_of(bars: DataFrame, bar_minutes: int) -> DataFrame:
    """The bar table's columns from one row of sums per symbol and bar."""
    width_us = bar_minutes * MICROS_PER_MINUTE
    return bars.select(
        "symbol",
        F.timestamp_micros("_bar_us").alias("window_start"),
        F.timestamp_micros(F.col("_bar_us") + F.lit(width_us)).alias("window_end"),
        F.col("open_price").cast(PRICE).alias("open_price"),
        F.col("close_price").cast(PRICE).alias("close_price"),
        F.col("high_price").cast(PRICE).alias("high_price"),
        F.col("low_price").cast(PRICE).alias("low_price"),
        "total_volume",
        "trade_count",
        vwap_from_sums(F.col("_notional_u"), F.col("_volume_u")).alias("vwap"),
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return against the symbol's previous bar, however far back.

    The window is partitioned by symbol and sorted by bar start; its input is
    one row per bar, so even a hot symbol's partition is bounded by the number
    of bars in the period, not by its trades.
    """
    w = Window.partitionBy("symbol").orderBy("window_start")
    prev = bars.select(
        "symbol", "window_start", "close_price",
        F.lag("window_start").over(w).alias("prev_window_start"),
        F.lag("close_price").over(w).alias("prev_close"),
    ).where(F.col("prev_window_start").isNotNull())
    ret = F.when(F.col("prev_close") != 0,
                 F.col("close_price").cast("double") / F.col("prev_close").cast("double") - F.lit(1.0))
    return prev.select("symbol", "window_start", "prev_window_start", "close_price", "prev_close",
                       ret.alias("bar_return"))


def rolling_volatility(returns: DataFrame, n: int = 12) -> DataFrame:
    """Sample standard deviation of the last ``n`` non-null bar returns, per symbol."""
    valid = returns.where(F.col("bar_return").isNotNull())
    w = Window.partitionBy("symbol").orderBy("window_start")
    frame = w.rowsBetween(-(n - 1), 0)
    out = valid.select(
        "symbol", "window_start",
        F.stddev_samp("bar_return").over(frame).alias("volatility"),
        F.count("bar_return").over(frame).alias("_n"),
    )
    return out.where(F.col("_n") >= n).select("symbol", "window_start", "volatility")


def abnormal_bars(bars: DataFrame, n: int = 12, threshold: float = 3.0) -> DataFrame:
    """Bars whose volume is at least ``threshold`` sample deviations from the previous ``n`` bars."""
    w = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(-n, -1)
    vol = F.col("total_volume").cast("double")
    stats = bars.select(
        "symbol", "window_start", "total_volume",
        F.avg(vol).over(w).alias("baseline_mean"),
        F.stddev_samp(vol).over(w).alias("baseline_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    scored = stats.where((F.col("_n") == n) & (F.col("baseline_sd") > 0)).withColumn(
        "z_score", (F.col("total_volume").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return scored.where(F.abs("z_score") >= threshold).select(
        "symbol", "window_start", "total_volume", "baseline_mean", "baseline_sd", "z_score")


def bar_vwap_of_trades(trades: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Each trade with its bar's unrounded VWAP as a double, NULL at zero bar volume.

    The bar sums are a window over the bar's own trades (one shuffle by
    symbol and bar, one scan); a bar spans five minutes of one symbol, so its
    group is bounded by time.
    """
    keyed = trades.withColumn("_bar_us", bar_start_us("trade_timestamp", bar_minutes))
    w = Window.partitionBy("symbol", "_bar_us")
    n = F.sum(notional_units("price", "volume")).over(w)
    v = F.sum(units("volume")).over(w)
    return keyed.withColumn("bar_vwap", F.when(v != 0, n.cast("double") / v.cast("double") / F.lit(1e4)))


def bad_ticks(trades: DataFrame, max_deviation_pct: float = 5.0, bar_minutes: int = 5) -> DataFrame:
    """Trades with a non-positive price or far from their bar's volume-weighted price."""
    with_vwap = bar_vwap_of_trades(trades, bar_minutes)
    dev = F.when(F.col("bar_vwap") > 0,
                 F.abs(F.col("price").cast("double") - F.col("bar_vwap")) / F.col("bar_vwap") * F.lit(100.0))
    scored = with_vwap.withColumn("deviation_pct", dev).withColumn(
        "reason",
        F.when(F.col("price") <= 0, F.lit("non_positive_price"))
        .when(F.col("deviation_pct") > max_deviation_pct, F.lit("off_vwap")),
    )
    return scored.where(F.col("reason").isNotNull()).select(
        "symbol", "trade_timestamp", "price", "volume", "reason", "deviation_pct")


def trading_sessions(trades: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Bursts of trading per symbol separated by pauses of at least ``gap_minutes``.

    Gaps are found per (symbol, UTC hour) with a lag window, so a hot symbol is
    split by hour rather than landing in one task. Sessions that run across an
    hour boundary are stitched back by a second, per-symbol pass over the
    segments; an hour holds at most 60 / gap_minutes + 1 of them, so that pass
    grows with the time span, not with the trades.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    us = epoch_us("trade_timestamp")
    t = trades.select("symbol", "volume", us.alias("_us"),
                      F.floor(us / F.lit(3_600_000_000)).cast("long").alias("_hour"))
    w = Window.partitionBy("symbol", "_hour").orderBy("_us")
    t = t.withColumn("_prev", F.lag("_us").over(w))
    t = t.withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") >= gap_us), 1).otherwise(0))
    t = t.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = t.groupBy("symbol", "_hour", "_seg").agg(
        F.min("_us").alias("_start"), F.max("_us").alias("_end"),
        F.count(F.lit(1)).alias("trade_count"), F.sum("volume").alias("total_volume"))
    # An hour's first segment continues the previous hour's last one when the pause is short.
    ws = Window.partitionBy("symbol").orderBy("_start")
    segs = segs.withColumn("_prev_end", F.lag("_end").over(ws))
    segs = segs.withColumn("_starts", F.when(
        F.col("_prev_end").isNull() | (F.col("_start") - F.col("_prev_end") >= gap_us), 1).otherwise(0))
    segs = segs.withColumn("_session", F.sum("_starts").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = segs.groupBy("symbol", "_session").agg(
        F.min("_start").alias("_s"), F.max("_end").alias("_e"),
        F.sum("trade_count").alias("trade_count"), F.sum("total_volume").alias("total_volume"))
    return sessions.select(
        "symbol", F.timestamp_micros("_s").alias("session_start"), F.timestamp_micros("_e").alias("session_end"),
        F.col("trade_count").cast("long").alias("trade_count"), F.col("total_volume").cast(VOLUME).alias("total_volume"))


def conditions_breakdown(trades: DataFrame) -> DataFrame:
    """Trade count and volume per symbol and condition code; no codes counts under NULL."""
    codes = F.when(F.size(F.array_distinct("conditions")) > 0, F.array_distinct("conditions")) \
        .otherwise(F.array(F.lit(None).cast("string")))
    exploded = trades.select("symbol", "volume", F.explode(F.coalesce(codes, F.array(F.lit(None).cast("string")))).alias("code"))
    return exploded.groupBy("symbol", "code").agg(
        F.count(F.lit(1)).alias("trade_count"), F.sum("volume").cast(VOLUME).alias("total_volume"))


def trades_per_symbol(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
