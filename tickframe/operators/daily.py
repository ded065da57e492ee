"""Daily per-symbol views that combine trade activity with the day's news.

Both sides are reduced to one row per (symbol, UTC day) before they meet, so
the join sees a few rows per symbol and day whatever the trade volume; AQE
turns it into a broadcast join once the reduced sizes are known at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.decimals import mean_units, range_pct, summed_units, units
from tickframe.functions.time import utc_date
from tickframe.schemas import PRICE, VOLUME

DAILY_COLUMNS = ["symbol", "event_date", "news_count", "trade_count", "total_volume", "avg_price",
                 "price_range_pct", "top_headlines"]


def day_sums(trades: DataFrame, *by: str) -> DataFrame:
    """Trades summed up per symbol and UTC day, or in parts by further columns that ``merged_day_sums`` puts together."""
    return trades.groupBy("symbol", utc_date("trade_timestamp").alias("event_date"), *by).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume").cast(VOLUME).alias("total_volume"),
        summed_units(F.sum("price")).alias("_price_u"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def merged_day_sums(sums: DataFrame) -> DataFrame:
    """One row per symbol and day from the parts of ``day_sums``."""
    total = lambda name: F.sum(name).cast(sums.schema[name].dataType).alias(name)
    return sums.groupBy("symbol", "event_date").agg(
        *map(total, ["trade_count", "total_volume", "_price_u"]),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))


def daily_trades(trades: DataFrame) -> DataFrame:
    """Count, volume, mean price and price range per symbol and UTC day of trading."""
    return days_of(day_sums(trades))


def days_of(sums: DataFrame) -> DataFrame:
    """The trade columns of the daily view from one row of sums per symbol and day."""
    return sums.select(
        "symbol", "event_date", "trade_count", "total_volume",
        mean_units(F.col("_price_u"), F.col("trade_count")).alias("avg_price"),
        F.col("min_price").cast(PRICE).alias("min_price"),
        F.col("max_price").cast(PRICE).alias("max_price"),
        range_pct(units("max_price"), units("min_price")).alias("price_range_pct"),
    )


def daily_news(news: DataFrame) -> DataFrame:
    """Article count and every headline, newest first (ties: higher article id first), per symbol and UTC day."""
    agg = news.groupBy("symbol", utc_date("published_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("news_count"),
        F.sort_array(F.collect_list(F.struct("published_at", "article_id", "headline")), asc=False).alias("_h"),
    )
    return agg.select("symbol", "event_date", "news_count", F.col("_h.headline").alias("headlines"))


def company_events(trades: DataFrame, news: DataFrame) -> DataFrame:
    """One row per symbol and day with trades, with that day's news count and headlines.

    Days with news but no trades get no row; a day without news has count 0
    and NULL headlines.
    """
    return with_news(daily_trades(trades), news)


def with_news(days: DataFrame, news: DataFrame) -> DataFrame:
    """Rows of ``daily_trades`` with the news count and headlines of their day."""
    joined = days.join(daily_news(news), ["symbol", "event_date"], "left")
    return joined.select(
        "symbol", "event_date",
        F.coalesce(F.col("news_count"), F.lit(0).cast("long")).alias("news_count"),
        "trade_count", "total_volume", "avg_price", "price_range_pct",
        F.col("headlines").alias("top_headlines"),
    )


def daily_counts(events: DataFrame) -> DataFrame:
    return events.select("symbol", "event_date", "news_count", "trade_count")


def screen_company_days(events: DataFrame, min_news: int = 3, min_range_pct: float = 2.0) -> DataFrame:
    """Days with at least ``min_news`` articles and a price range of at least ``min_range_pct`` percent."""
    bound = F.lit(str(min_range_pct)).cast(T.DecimalType(18, 4))
    return events.where((F.col("news_count") >= min_news) & (F.col("price_range_pct") >= bound))


def news_only_days(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Symbol days with articles but no trades of that symbol, which the daily view leaves out."""
    n = news.groupBy("symbol", utc_date("published_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("news_count"))
    t = trades.select("symbol", utc_date("trade_timestamp").alias("event_date")).distinct()
    return n.join(t, ["symbol", "event_date"], "left_anti")


def top_movers_daily(events: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` symbols with the widest price range (ties by symbol)."""
    w = Window.partitionBy("event_date").orderBy(F.desc("price_range_pct"), F.asc("symbol"))
    ranked = events.select("event_date", "symbol", "price_range_pct", "news_count", "trade_count",
                           F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "event_date", F.col("rank").cast("int").alias("rank"), "symbol", "price_range_pct", "news_count", "trade_count")


def top_news_reactions(reactions: DataFrame, k: int = 10) -> DataFrame:
    """Per publication day, the ``k`` articles with the largest absolute price change (ties by id)."""
    valid = reactions.where(F.col("price_change_pct").isNotNull()).withColumn("pub_date", utc_date("published_at"))
    w = Window.partitionBy("pub_date").orderBy(F.desc(F.abs("price_change_pct")), F.asc("news_id"))
    ranked = valid.select("pub_date", "news_id", "symbol", "price_change_pct", "post_trade_count",
                          F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "pub_date", F.col("rank").cast("int").alias("rank"), "news_id", "symbol", "price_change_pct", "post_trade_count")
