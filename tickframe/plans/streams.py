"""Streaming jobs over the landed tables.

By default each job starts its stream in drain mode (process everything
pending, then stop), waits for it and returns the table the stream maintains.
With ``every_seconds`` it takes in new files at that interval until a stop
is requested (``streaming.stopping``), which lets the running micro-batch finish. With ``root`` the tables and the stream's progress stay in that
folder, and the next run goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import BAR_COLUMNS
from tickframe.schemas import ALERTS, ARTICLES, BARS, REACTIONS, TRADES
from tickframe.session import checkpoint_dir, prepare, scratch_path
from tickframe.sources.sinks import path_exists, read_written
from tickframe.sources.tables import follow_written, read_table, read_table_stream
from tickframe.streaming import closed_bars as C
from tickframe.streaming import early
from tickframe.streaming import pipelines as P
from tickframe.streaming.stopping import wait_for


def _pace(every_seconds: int) -> dict:
    return {"trigger_seconds": every_seconds} if every_seconds else {"drain": True}


def trade_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0) -> DataFrame:
    """Stored trades after streaming every landed frame through ingestion."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "trade_stream")
    base = read_table(spark, tables_dir, "trade_ticks")
    wait_for(P.trade_ingest_stream(spark, read_table_stream(spark, tables_dir, "trade_frames"), base, root,
                               f"{root}/_checkpoint", **_pace(every_seconds)))
    return base.unionByName(read_written(spark, f"{root}/trades", TRADES))


def news_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0) -> DataFrame:
    """Stored articles after streaming every landed response through ingestion."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "news_stream")
    base = read_table(spark, tables_dir, "news_articles")
    watchlist = read_table(spark, tables_dir, "watchlist")
    wait_for(P.news_ingest_stream(spark, read_table_stream(spark, tables_dir, "news_responses"), watchlist, base, root,
                              f"{root}/_checkpoint", **_pace(every_seconds)))
    return base.unionByName(P.streamed_articles(spark, root))


def stream_trade_bars(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0) -> DataFrame:
    """The bar table kept by the streaming bar job after the trade table is fully read."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "bar_stream")
    wait_for(P.bar_stream(spark, read_table_stream(spark, tables_dir, "trade_ticks"),
                      lambda: read_table(spark, tables_dir, "trade_ticks"),
                      f"{root}/bars", f"{root}/_checkpoint", **_pace(every_seconds)))
    return read_written(spark, f"{root}/bars", BARS).select(*BAR_COLUMNS)


def stream_news_windows(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0) -> DataFrame:
    """Reaction rows kept by the streaming reaction job after both tables are fully read."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "reaction_stream")
    wait_for(P.reaction_stream(spark, read_table_stream(spark, tables_dir, "news_articles"),
                           read_table_stream(spark, tables_dir, "trade_ticks"),
                           lambda: read_table(spark, tables_dir, "news_articles"),
                           lambda: read_table(spark, tables_dir, "trade_ticks"), f"{root}/reactions", f"{root}/_checkpoint",
                           **_pace(every_seconds)))
    return read_written(spark, f"{root}/reactions", REACTIONS).drop("created_at")


def landed_trade_bars(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0,
                      bar_minutes: int = 5, max_files: int = 16) -> DataFrame:
    """The bar table over the distinct trades of all files landed in ``trade_landings`` so far, up to ``max_files`` a micro-batch."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "landed_bars")
    wait_for(P.landed_bar_stream(spark, read_table_stream(spark, tables_dir, "trade_landings", max_files), root, f"{root}/_checkpoint",
                             bar_minutes, **_pace(every_seconds)))
    return read_written(spark, f"{root}/bars", BARS).select(*BAR_COLUMNS)


def closed_trade_bars(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0, bar_minutes: int = 5,
                      delay_minutes: int = 10, max_files: int | None = None) -> DataFrame:
    """Bars over ``trade_landings``, each published once when complete, with the number of trades that came too late for it."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "closed_bars")
    wait_for(C.closed_bar_stream(spark, read_table_stream(spark, tables_dir, "trade_landings", max_files), root, f"{root}/_checkpoint",
                                 bar_minutes, delay_minutes, **_pace(every_seconds)))
    return C.closed_bars(spark, root)


def news_price_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0, pre_minutes: int = 15,
                      post_minutes: int = 60, threshold_pct: float = 0.5) -> DataFrame:
    """The first trade after each article that moves the price by ``threshold_pct``, kept current by a stream."""
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "alert_stream")
    table = lambda name: lambda: read_table(spark, tables_dir, name)
    wait_for(P.alert_stream(spark, read_table_stream(spark, tables_dir, "news_articles"), read_table_stream(spark, tables_dir, "trade_ticks"),
                            table("news_articles"), table("trade_ticks"), f"{root}/alerts", f"{root}/_checkpoint", pre_minutes, post_minutes,
                            threshold_pct, **_pace(every_seconds)))
    return read_written(spark, f"{root}/alerts", ALERTS).where("alert_time is not null")


def live_feed_reactions(spark: SparkSession, tables_dir: str, landed_dir: str | None = None, root: str | None = None, every_seconds: int = 0,
                        pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    """Both feeds from their landed files to reaction rows, for every stored and every new article.

    Streams ``live_frames`` and ``live_responses`` (under ``landed_dir``, if given) into
    stores under ``root`` that extend the tables in ``tables_dir``; a third
    stream follows the stores and keeps the reaction rows current. Rows for the
    articles stored before are computed once, when ``root`` is new.
    """
    prepare(spark)
    checkpoint_dir(spark)
    root = root or scratch_path(spark, "live_feeds")
    trades, news = read_table(spark, tables_dir, "trade_ticks"), read_table(spark, tables_dir, "news_articles")
    landed_dir = landed_dir or tables_dir
    all_trades = lambda: trades.unionByName(read_written(spark, f"{root}/trade_feed/trades", TRADES))
    all_news = lambda: news.unionByName(P.streamed_articles(spark, f"{root}/news_feed"))
    if not path_exists(spark, f"{root}/reactions"):
        P.seed_reactions(news, trades, f"{root}/reactions", pre_minutes, post_minutes)
    feeds = lambda: (
        P.trade_ingest_stream(spark, read_table_stream(spark, landed_dir, "live_frames"), trades, f"{root}/trade_feed", f"{root}/_trades", **_pace(every_seconds)),
        P.news_ingest_stream(spark, read_table_stream(spark, landed_dir, "live_responses"), read_table(spark, tables_dir, "watchlist"), news,
                             f"{root}/news_feed", f"{root}/_news", **_pace(every_seconds)))
    reactions = lambda: P.reaction_stream(
        spark, follow_written(spark, f"{root}/news_feed/articles", ARTICLES).where("symbol is not null"),
        follow_written(spark, f"{root}/trade_feed/trades", TRADES), all_news, all_trades, f"{root}/reactions", f"{root}/_reactions",
        pre_minutes, post_minutes, **_pace(every_seconds))
    if every_seconds:
        wait_for(*feeds(), reactions())
    else:
        wait_for(*feeds())
        wait_for(reactions())
    # An article whose first valid copy turned up late may have been judged under another symbol or time before.
    current = all_news().select(F.col("article_id").alias("news_id"), "symbol", "published_at")
    return read_written(spark, f"{root}/reactions", REACTIONS).drop("created_at").join(current, current.columns, "left_semi")


def early_trade_bars(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0, bar_minutes: int = 5,
                     delay_minutes: int = 10) -> DataFrame:
    """Bars written while trades stream in, as soon as trades ``delay_minutes`` past their end have come."""
    prepare(spark)
    root = root or scratch_path(spark, "early_bars")
    rows = early.early_bars(read_table_stream(spark, tables_dir, "trade_ticks"), bar_minutes, delay_minutes)
    wait_for(early.append_stream(rows, f"{root}/bars", f"{root}/_checkpoint", **_pace(every_seconds)))
    return spark.read.schema(rows.schema).parquet(f"{root}/bars")


def early_news_reactions(spark: SparkSession, tables_dir: str, root: str | None = None, every_seconds: int = 0, pre_minutes: int = 15,
                         post_minutes: int = 60, delay_minutes: int = 10) -> DataFrame:
    """Reaction rows written while both feeds stream in, as soon as both are ``delay_minutes`` past an article's window."""
    prepare(spark)
    root = root or scratch_path(spark, "early_reactions")
    news, trades = (read_table_stream(spark, tables_dir, name) for name in ("news_articles", "trade_ticks"))
    rows = early.early_reactions(news, trades, pre_minutes, post_minutes, delay_minutes)
    wait_for(early.append_stream(rows, f"{root}/reactions", f"{root}/_checkpoint", **_pace(every_seconds)))
    return spark.read.schema(rows.schema).parquet(f"{root}/reactions")
