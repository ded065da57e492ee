"""Alerts on articles that move their stock's price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.decimals import units, vwap_change_pct
from tickframe.functions.time import MICROS_PER_MINUTE, epoch_us, floor_us
from tickframe.operators.reactions import window_sums

_INT = T.DecimalType(38, 0)


def _price_bound(notional: Column, volume: Column, share: int, up: bool) -> Column:
    """``share`` millionths of notional / volume in whole price units, rounded up or down; exact without long products."""
    whole = lambda a, b: ((a - a % b) / b).cast(_INT)
    rest = ((notional % volume) * share).cast(_INT)
    millionths = (whole(notional, volume) * share + whole(rest, volume)).cast(_INT)
    million = F.lit(10 ** 6).cast(_INT)
    bound = whole(millionths, million)
    return (bound + F.when((millionths % million > 0) | (rest % volume > 0), 1).otherwise(0)).cast(_INT) if up else bound


def price_alerts(news: DataFrame, trades: DataFrame, pre_minutes: int = 15, post_minutes: int = 60, threshold_pct: float = 0.5) -> DataFrame:
    """Per article, the first trade after it whose price is ``threshold_pct`` away from the VWAP before it.

    Articles without such a trade, or without a positive VWAP in their window
    before, give no row. The lowest and highest price of every minute name the
    minutes in which an article's alert can lie, at most three; only their
    trades are looked at one by one.
    """
    share = round(threshold_pct * 10 ** 4)
    positive = trades.where("price > 0").select("symbol", "trade_timestamp", "price", "volume", units("price").alias("_price"),
                                                floor_us(epoch_us("trade_timestamp"), MICROS_PER_MINUTE).alias("_minute"))
    articles = news.select("article_id", "symbol", "published_at", epoch_us("published_at").alias("t_us"))
    sums = window_sums(articles, trades, [(pre_minutes, 0)], ["article_id", "published_at"]).where(
        F.signum("pre_nu_0") * F.signum("pre_vu_0") > 0).select(
        "article_id", "symbol", "published_at", "t_us", F.abs("pre_nu_0").alias("_n"), F.abs("pre_vu_0").alias("_v"))
    asked = sums.withColumns({
        "_high": _price_bound(F.col("_n"), F.col("_v"), 10 ** 6 + share, True), "_low": _price_bound(F.col("_n"), F.col("_v"), 10 ** 6 - share, False),
        "_end": F.col("t_us") + post_minutes * MICROS_PER_MINUTE})
    first, last = (floor_us(F.col(c), MICROS_PER_MINUTE) for c in ("t_us", "_end"))
    ranges = positive.groupBy("symbol", "_minute").agg(F.min("_price").alias("_least"), F.max("_price").alias("_most"))
    moved = asked.withColumn("_minute", F.explode(F.sequence(first, last, F.lit(MICROS_PER_MINUTE)))).join(ranges, ["symbol", "_minute"]).where(
        "_most >= _high or _least <= _low")
    # A window covers its first and last minute in part, so their trade may lie outside it.
    inner = (F.col("_minute") > first) & (F.col("_minute") < last)
    minutes = moved.groupBy("article_id", "symbol", "published_at", "t_us", "_end", "_n", "_v", "_high", "_low").agg(F.array_compact(F.array(
        F.min(F.when(F.col("_minute") == first, first)), F.min(F.when(inner, F.col("_minute"))), F.max(F.when(F.col("_minute") == last, last)))).alias("_minutes"))
    inside = epoch_us("trade_timestamp").between(F.col("t_us"), F.col("_end"))
    hits = minutes.withColumn("_minute", F.explode(F.array_distinct("_minutes"))).join(positive, ["symbol", "_minute"]).where(
        inside & ((F.col("_price") >= F.col("_high")) | (F.col("_price") <= F.col("_low"))))
    alerts = hits.groupBy("article_id", "symbol", "published_at", "_n", "_v").agg(F.min(F.struct("trade_timestamp", "price", "volume")).alias("_t"))
    # The trade's price as the VWAP of a single share.
    move = vwap_change_pct(F.col("_n"), F.col("_v"), (units("_t.price") * 10 ** 4).cast(_INT), F.lit(10 ** 4).cast(_INT))
    return alerts.select("article_id", "symbol", "published_at", F.col("_t.trade_timestamp").alias("alert_time"), F.col("_t.price").alias("alert_price"),
                         move.alias("move_pct"))
