"""First results while the feeds are still running, from Spark's own streaming state.

A watermark follows the latest event times at a distance. Once it has passed a
bar or an article's window, the result is written and its state dropped. Rows
that come later still do not change it; the tables that ``pipelines`` keeps
do take them in. Where nothing is later than the distance, both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.decimals import notional_units, units, vwap_from_sums
from tickframe.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_us, floor_us
from tickframe.operators.bars import bar_aggregates
from tickframe.operators.reactions import reaction_columns
from tickframe.schemas import PRICE
from tickframe.session import prepare


def append_stream(rows: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 60, drain: bool = False, name: str = "early") -> StreamingQuery:
    """Write finished rows as Parquet under ``path``, each exactly once."""
    prepare(rows.sparkSession)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=f"{trigger_seconds} seconds")).start()


def early_bars(trades: DataFrame, bar_minutes: int = 5, delay_minutes: int = 10) -> DataFrame:
    """Bars of a stream of stored trades, each written once trades ``delay_minutes`` past its end have come."""
    if 60 % bar_minutes:
        raise ValueError("bar_minutes must divide 60")
    timed = trades.withWatermark("trade_timestamp", f"{delay_minutes} minutes")
    bars = timed.groupBy("symbol", F.window("trade_timestamp", f"{bar_minutes} minutes").alias("w")).agg(*bar_aggregates())
    prices = [F.col(c).cast(PRICE).alias(c) for c in ("open_price", "close_price", "high_price", "low_price")]
    return bars.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *prices, "total_volume", "trade_count",
                       vwap_from_sums(F.col("_notional_u"), F.col("_volume_u")).alias("vwap"))


def early_reactions(news: DataFrame, trades: DataFrame, pre_minutes: int = 15, post_minutes: int = 60, delay_minutes: int = 10) -> DataFrame:
    """Reaction rows of streams of articles and trades, each written once both feeds are ``delay_minutes`` past its window."""
    articles = news.select("article_id", F.col("symbol").alias("_symbol"), "published_at").withWatermark("published_at", f"{delay_minutes} minutes")
    priced = trades.select("symbol", "trade_timestamp", units("volume").alias("_vu"), notional_units("price", "volume").alias("_nu")) \
        .withWatermark("trade_timestamp", f"{delay_minutes} minutes")
    # Both sides also meet hour by hour, so that a trade is held against the articles around it and not all those of its symbol.
    reach = [floor_us(epoch_us("published_at") + F.lit(minutes * MICROS_PER_MINUTE), MICROS_PER_HOUR) for minutes in (-pre_minutes, post_minutes)]
    articles = articles.withColumn("_near_hour", F.explode(F.sequence(*reach, F.lit(MICROS_PER_HOUR))))
    priced = priced.withColumn("_hour", floor_us(epoch_us("trade_timestamp"), MICROS_PER_HOUR))
    near = F.expr(f"_symbol = symbol and _near_hour = _hour and trade_timestamp >= published_at - interval {pre_minutes} minutes "
                  f"and trade_timestamp <= published_at + interval {post_minutes} minutes")
    pairs = articles.join(priced, near, "left_outer")
    sums = []
    for side, inside in (("pre", F.col("trade_timestamp") < F.col("published_at")), ("post", F.col("trade_timestamp") >= F.col("published_at"))):
        sums.append(F.count(F.when(inside, 1)).alias(f"{side}_cnt_0"))
        sums += [F.coalesce(F.sum(F.when(inside, F.col(f"_{kind}"))), F.lit(0)).cast("decimal(38,0)").alias(f"{side}_{kind}_0") for kind in ("vu", "nu")]
    totals = pairs.groupBy("article_id", "_symbol", "published_at").agg(*sums)
    return totals.select(F.col("article_id").alias("news_id"), F.col("_symbol").alias("symbol"), "published_at",
                         F.lit(pre_minutes).alias("pre_window_minutes"), F.lit(post_minutes).alias("post_window_minutes"), *reaction_columns(0))
