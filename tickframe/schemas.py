"""Table and envelope schemas.

Prices are ``DECIMAL(12,4)``, volumes ``DECIMAL(18,4)`` and percentages
``DECIMAL(18,4)``; all timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
VOLUME = T.DecimalType(18, 4)
PCT = T.DecimalType(18, 4)

# Landed stream frames, one JSON message per row, in arrival order (received_at, frame_seq).
TRADE_FRAMES = T.StructType([
    T.StructField("frame_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Landed news-feed responses, one per queried symbol and poll; a poll shares fetched_at.
NEWS_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("symbol_rank", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TRADES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("volume", VOLUME),
    T.StructField("trade_timestamp", T.TimestampType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

# Stored trades as the files in which they landed; a file written again repeats its trades.
TRADE_LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("volume", VOLUME),
    T.StructField("trade_timestamp", T.TimestampType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Valid articles as received, per fetch date and queried symbol.
NEWS_ARCHIVE = T.StructType([
    T.StructField("fetch_date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("article_json", T.StringType()),
])

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("open_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("total_volume", VOLUME),
    T.StructField("trade_count", T.LongType()),
    T.StructField("vwap", PRICE),
    T.StructField("created_at", T.TimestampType()),
])

REACTIONS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("pre_window_minutes", T.IntegerType()),
    T.StructField("post_window_minutes", T.IntegerType()),
    T.StructField("pre_trade_count", T.LongType()),
    T.StructField("pre_total_volume", VOLUME),
    T.StructField("pre_vwap", PRICE),
    T.StructField("post_trade_count", T.LongType()),
    T.StructField("post_total_volume", VOLUME),
    T.StructField("post_vwap", PRICE),
    T.StructField("price_change_pct", PCT),
    T.StructField("volume_change_pct", PCT),
    T.StructField("created_at", T.TimestampType()),
])

# First price move after each article; without an alert_time where there was none.
ALERTS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("alert_time", T.TimestampType()),
    T.StructField("alert_price", PRICE),
    T.StructField("move_pct", PCT),
])

DAILY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("news_count", T.LongType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("total_volume", VOLUME),
    T.StructField("avg_price", PRICE),
    T.StructField("price_range_pct", PCT),
    T.StructField("top_headlines", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "live_frames": TRADE_FRAMES,
    "live_responses": NEWS_RESPONSES,
    "trade_frames": TRADE_FRAMES,
    "news_responses": NEWS_RESPONSES,
    "watchlist": WATCHLIST,
    "trade_ticks": TRADES,
    "trade_landings": TRADE_LANDINGS,
    "news_articles": ARTICLES,
    "bar_history": BARS,
    "reaction_history": REACTIONS,
    "daily_history": DAILY,
}

# Storage limits of the stored tables.
MAX_SYMBOL_CHARS = 10
MAX_SOURCE_CHARS = 100
MAX_CATEGORY_CHARS = 50
