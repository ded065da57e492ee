"""As-of lookups: the last trade at or before an instant, the first trade after it.

Spark has no as-of join, and a window over all trades of a symbol would put a
hot symbol in one task. The lookup is split by (symbol, hour):

1. Within its hour, a query instant is sorted together with that hour's
   trades and takes the nearest trade on the wanted side from a running
   ``last(..., ignorenulls)``.
2. When its own hour has no such trade, it takes the nearest trade of an
   earlier (or later) hour from a per-(symbol, hour) summary, which has one
   row per hour with trades and so grows with the calendar, not with trades.

There is no distance limit: the summary pass reaches back (or forward) over
any number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import bounded_broadcast
from tickframe.functions.time import MICROS_PER_HOUR, epoch_us, floor_us

_LATEST = Window.unboundedPreceding


def _trade_rows(trades: DataFrame, bucket_us: int) -> DataFrame:
    us = epoch_us("trade_timestamp")
    return trades.select("symbol", us.alias("_us"), floor_us(us, bucket_us).alias("_h"), "price", "volume")


def asof_trades(points: DataFrame, trades: DataFrame, directions: tuple[str, ...] = ("prev", "next"),
                bucket_us: int = MICROS_PER_HOUR) -> DataFrame:
    """For each point (``pid``, ``symbol``, ``q_us``), the nearest trade on each requested side.

    ``prev``: greatest trade by (time, price, volume) with time <= q.
    ``next``: smallest trade by (time, price, volume) with time > q.
    Both sides come from one shuffle of the trades by (symbol, hour), sorted
    once per direction. Returns ``pid`` and, per direction d, ``d_us`` and
    ``d_price`` (NULL when no such trade exists). ``bucket_us`` is the time
    slice of the sorted pass (an hour by default).
    """
    t = _trade_rows(trades, bucket_us)
    p = points.select("pid", "symbol", "q_us", floor_us(F.col("q_us"), bucket_us).alias("_h"))
    val_type = trade_val_type(trades)
    trade_val = F.struct(F.col("_us").alias("trade_us"), F.col("price").alias("trade_price"))
    # Only slices that hold a point are sorted; the summary below still covers all of them.
    near = t.join(bounded_broadcast(p.select("symbol", "_h").distinct()), ["symbol", "_h"], "left_semi")
    rows = near.select("symbol", "_h", "_us", F.lit(False).alias("_point"), "price", "volume",
                    F.lit(None).cast(points.schema["pid"].dataType).alias("pid"), trade_val.alias("_val")).unionByName(
        p.select("symbol", "_h", F.col("q_us").alias("_us"), F.lit(True).alias("_point"),
                 F.lit(None).cast(trades.schema["price"].dataType).alias("price"),
                 F.lit(None).cast(trades.schema["volume"].dataType).alias("volume"), "pid",
                 F.lit(None).cast(val_type).alias("_val")))
    orders = {
        # At equal time, trades sort before points for "at or before" and after them for "strictly after".
        "prev": [F.col("_us").asc(), F.col("_point").asc(), F.col("price").asc(), F.col("volume").asc()],
        "next": [F.col("_us").desc(), F.col("_point").desc(), F.col("price").desc(), F.col("volume").desc()],
    }
    in_hour = rows.select("pid", "symbol", "_h", *[
        F.last("_val", ignorenulls=True).over(
            Window.partitionBy("symbol", "_h").orderBy(*orders[d]).rowsBetween(_LATEST, 0)).alias(f"_in_{d}")
        for d in directions]).where(F.col("pid").isNotNull())

    # Nearest trade of another hour: a per-(symbol, hour) summary (map-side combined over a column-pruned
    # scan), scanned per symbol in hour order.
    key = F.struct("_us", "price", "volume")
    summary = t.groupBy("symbol", "_h").agg(F.max(key).alias("_last"), F.min(key).alias("_first")).select(
        "symbol", "_h", F.lit(1).alias("_kind"),
        F.struct(F.col("_last._us").alias("trade_us"), F.col("_last.price").alias("trade_price")).alias("_prev"),
        F.struct(F.col("_first._us").alias("trade_us"), F.col("_first.price").alias("trade_price")).alias("_next"))
    wanted = p.select("symbol", "_h").distinct().select(
        "symbol", "_h", F.lit(0).alias("_kind"), F.lit(None).cast(val_type).alias("_prev"),
        F.lit(None).cast(val_type).alias("_next"))
    hour_orders = {"prev": [F.col("_h").asc(), F.col("_kind").asc()], "next": [F.col("_h").desc(), F.col("_kind").asc()]}
    other = summary.unionByName(wanted).select("symbol", "_h", "_kind", *[
        F.last(f"_{d}", ignorenulls=True).over(
            Window.partitionBy("symbol").orderBy(*hour_orders[d]).rowsBetween(_LATEST, 0)).alias(f"_other_{d}")
        for d in directions]).where(F.col("_kind") == 0).drop("_kind")
    found = in_hour.join(other, ["symbol", "_h"], "left")
    out = [F.col("pid")]
    for d in directions:
        best = F.coalesce(F.col(f"_in_{d}"), F.col(f"_other_{d}"))
        out += [best.trade_us.alias(f"{d}_us"), best.trade_price.alias(f"{d}_price")]
    return found.select(*out)


def trade_val_type(trades: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("trade_us", T.LongType()),
                         T.StructField("trade_price", trades.schema["price"].dataType)])


def asof_price_at_publication(news: DataFrame, trades: DataFrame) -> DataFrame:
    """For each article, the last trade at or before publication and the first trade after it."""
    pts = news.select(F.col("article_id").alias("pid"), "symbol", epoch_us("published_at").alias("q_us"))
    both = asof_trades(pts, trades, ("prev", "next"))
    base = news.select(F.col("article_id").alias("pid"), "symbol", "published_at")
    return base.join(both, "pid", "left").select(
        F.col("pid").alias("news_id"), "symbol", "published_at",
        F.timestamp_micros("prev_us").alias("prev_trade_time"), F.col("prev_price"),
        F.timestamp_micros("next_us").alias("next_trade_time"), F.col("next_price"))


def price_path_after_news(news: DataFrame, trades: DataFrame, offsets: tuple[int, ...] = (1, 5, 15, 30, 60)) -> DataFrame:
    """Return from the last price at publication to the last price at each offset after it.

    Each article asks for the last trade at publication and at every offset
    in one lookup; the base price is spread to the offsets with a window over
    the article's few rows rather than a self-join.
    """
    all_offsets = (0,) + tuple(offsets)
    pts = news.select(
        F.col("article_id").alias("news_id"), "symbol", epoch_us("published_at").alias("_t"),
        F.explode(F.array(*[F.lit(o) for o in all_offsets])).alias("offset_minutes"))
    pts = pts.select(F.struct("news_id", "offset_minutes").alias("pid"), "symbol",
                     (F.col("_t") + F.col("offset_minutes").cast("long") * F.lit(60_000_000)).alias("q_us"))
    found = asof_trades(pts, trades, ("prev",)).select(
        F.col("pid.news_id").alias("news_id"), F.col("pid.offset_minutes").alias("offset_minutes"),
        F.col("prev_price").alias("price"))
    base = F.max(F.when(F.col("offset_minutes") == 0, F.col("price"))).over(Window.partitionBy("news_id"))
    out = found.withColumn("base_price", base).where((F.col("offset_minutes") > 0) & F.col("base_price").isNotNull())
    ret = F.when(F.col("base_price") > 0,
                 F.col("price").cast("double") / F.col("base_price").cast("double") - F.lit(1.0))
    return out.select("news_id", F.col("offset_minutes").cast("int").alias("offset_minutes"), "base_price",
                      "price", ret.alias("ret"))
