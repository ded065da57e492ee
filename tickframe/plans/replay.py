"""Rebuild the stored and curated tables from the archives.

The trade archive keeps every parsed element (not deduplicated) with its
arrival order and exact numbers, the news archive each day's valid articles as
JSON. Both feeds are deduplicated again from scratch: trades by key with the
first arrival winning, articles by id with the earliest archived copy winning.
The curated tables are then recomputed in full, with no lookback.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.time import instant_lit
from tickframe.operators import bars as B
from tickframe.operators import daily as D
from tickframe.operators import news_ingest as N
from tickframe.operators import reactions as R
from tickframe.operators import trade_ingest as TI
from tickframe.plans.ingest import archive_news, archive_trades, read_news_archive
from tickframe.schemas import MAX_SYMBOL_CHARS, PRICE, VOLUME
from tickframe.session import checkpoint_dir, prepare, scratch_path
from tickframe.sources.tables import read_table


def trades_from_archive(archive: DataFrame) -> DataFrame:
    """Stored trades rebuilt from archive rows: storable rows only, rounded, first arrival per key."""
    typed = archive.select(
        "symbol", F.col("price_text").try_cast(PRICE).alias("price"), F.col("volume_text").try_cast(VOLUME).alias("volume"),
        "trade_timestamp", "conditions", "frame_seq", "pos", "received_at")
    storable = typed.where(F.col("price").isNotNull() & F.col("volume").isNotNull()
                           & (F.length("symbol") <= MAX_SYMBOL_CHARS))
    return TI.dedup_trades(storable)


def rebuild_tables(spark: SparkSession, trade_archive: str, news_archive: str, root: str) -> None:
    """Write ``trades``, ``articles``, ``bars``, ``reactions`` and ``daily`` under ``root`` from the two archives alone."""
    trades = trades_from_archive(spark.read.parquet(trade_archive)).select(*TI.TRADE_COLUMNS, "conditions")
    trades.withColumn("ingested_at", instant_lit(datetime.now(timezone.utc))).write.mode("overwrite").parquet(f"{root}/trades")
    N.articles_from_archive(read_news_archive(spark, news_archive)).write.mode("overwrite").parquet(f"{root}/articles")
    stored_trades, stored_news = (spark.read.parquet(f"{root}/{name}") for name in ("trades", "articles"))
    B.trade_summaries(stored_trades, 5).write.mode("overwrite").parquet(f"{root}/bars")
    R.news_trade_windows(stored_news, stored_trades).write.mode("overwrite").parquet(f"{root}/reactions")
    D.company_events(stored_trades, stored_news).write.mode("overwrite").parquet(f"{root}/daily")


def replay_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive both feeds, then rebuild trades, articles, bars, reaction rows and daily rows; returns each table's row count."""
    prepare(spark)
    checkpoint_dir(spark)
    root = scratch_path(spark, "replay")
    archive_trades(spark, TI.trade_archive(read_table(spark, tables_dir, "trade_frames")), f"{root}/trade_archive")
    ranked = N.with_symbol_rank(N.explode_responses(read_table(spark, tables_dir, "news_responses")),
                                read_table(spark, tables_dir, "watchlist"))
    archive_news(spark, N.archive_rows(N.normalize(ranked)), f"{root}/news_archive")
    rebuild_tables(spark, f"{root}/trade_archive", f"{root}/news_archive", root)
    counts = None
    for name in ["trade_archive", "trades", "articles", "bars", "reactions", "daily"]:
        c = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
