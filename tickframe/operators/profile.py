"""Intraday shape of trading: volume profile, missing bars, co-movement, clusters.

The regular session is 14:30 to 21:00 UTC, 78 slots of five minutes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_us, utc_date

SESSION_OPEN_MINUTE = 14 * 60 + 30
SESSION_CLOSE_MINUTE = 21 * 60
SLOT_MINUTES = 5
SLOTS = (SESSION_CLOSE_MINUTE - SESSION_OPEN_MINUTE) // SLOT_MINUTES


def slot_names() -> list[str]:
    return [f"{(SESSION_OPEN_MINUTE + i * SLOT_MINUTES) // 60:02d}:{(SESSION_OPEN_MINUTE + i * SLOT_MINUTES) % 60:02d}"
            for i in range(SLOTS)]


def _session_trades(trades: DataFrame) -> DataFrame:
    """Trades inside the regular session with their UTC day and slot index."""
    us = epoch_us("trade_timestamp")
    minute_of_day = F.floor((us - F.floor(us / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE))
    t = trades.select("symbol", "volume", "price", "trade_timestamp", us.alias("_us"),
                      utc_date("trade_timestamp").alias("day"), minute_of_day.cast("int").alias("_m"))
    t = t.where((F.col("_m") >= SESSION_OPEN_MINUTE) & (F.col("_m") < SESSION_CLOSE_MINUTE))
    return t.withColumn("slot", ((F.col("_m") - SESSION_OPEN_MINUTE) / SLOT_MINUTES).cast("int"))


def intraday_volume_profile(trades: DataFrame) -> DataFrame:
    """Mean share of a session day's volume traded in each five-minute slot, per symbol.

    Slot volumes per (symbol, day, slot) are one aggregate of the trades;
    day totals and shares follow from that small table. Every symbol gets all
    78 slots by exploding the slot list on its own row, so slots without
    trades count as a zero share.
    """
    t = _session_trades(trades)
    slot_vol = t.groupBy("symbol", "day", "slot").agg(F.sum("volume").alias("v"))
    # Day totals by a window over the (small) slot table, so the trades are aggregated once.
    day_vol = F.sum("v").over(Window.partitionBy("symbol", "day"))
    shares = slot_vol.withColumn("dv", day_vol).where(F.col("dv") != 0).select(
        "symbol", "day", "slot", (F.col("v").cast("double") / F.col("dv").cast("double")).alias("share"))
    per_slot = shares.groupBy("symbol", "slot").agg(F.sum("share").alias("_s")) \
        .withColumn("days", F.lit(None).cast("long"))
    per_symbol = shares.groupBy("symbol").agg(F.count_distinct("day").alias("days")) \
        .withColumn("slot", F.lit(None).cast("int")).withColumn("_s", F.lit(None).cast("double"))
    names = F.array(*[F.lit(n) for n in slot_names()])
    grid = per_symbol.select("symbol", "days", F.posexplode(names).alias("slot", "slot_name"))
    out = grid.join(per_slot.select("symbol", "slot", "_s"), ["symbol", "slot"], "left")
    return out.select("symbol", F.col("slot_name").alias("slot"), "days",
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("days")).alias("mean_share"))


def missing_bars(watchlist: DataFrame, trades: DataFrame) -> DataFrame:
    """Session slots of trading days in which a watchlist symbol did not trade.

    Trading days (UTC dates with any session trade) are read back as a short
    list, one entry per calendar day, and laid out per watchlist symbol by
    exploding that list; occupied slots are removed with an anti join.
    """
    t = _session_trades(trades)
    days = [r["day"] for r in t.select("day").distinct().collect()]
    if not days:
        return watchlist.select("symbol", F.lit(None).cast("timestamp").alias("window_start")).limit(0)
    day_list = F.array(*[F.lit(d) for d in sorted(days)])
    starts = F.array(*[F.lit(SESSION_OPEN_MINUTE + i * SLOT_MINUTES) for i in range(SLOTS)])
    grid = watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct() \
        .select("symbol", F.explode(day_list).alias("day")).select("symbol", "day", F.explode(starts).alias("_m"))
    grid = grid.select("symbol", F.timestamp_micros(
        epoch_us(F.to_timestamp(F.col("day"))) + F.col("_m").cast("long") * F.lit(MICROS_PER_MINUTE)).alias("window_start"))
    occupied = t.select("symbol", F.timestamp_micros(
        F.floor(F.col("_us") / F.lit(SLOT_MINUTES * MICROS_PER_MINUTE)).cast("long")
        * F.lit(SLOT_MINUTES * MICROS_PER_MINUTE)).alias("window_start")).distinct()
    return grid.join(occupied, ["symbol", "window_start"], "left_anti")


#: Symbols in a block of the pairwise sums; two blocks and one day of bars meet in a task.
BLOCK_SYMBOLS = 64


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over one day's common bars for the symbol pairs of blocks ``a`` and ``b``, each pair once."""
    wide = rows.pivot(index="window_start", columns="symbol", values="bar_return").sort_index(axis=1)
    block = rows.drop_duplicates("symbol").set_index("symbol")["block"].loc[wide.columns].to_numpy()
    held = wide.notna().to_numpy(float)
    x = wide.fillna(0.0).to_numpy()
    n = held.T @ held
    across = block[:, None] != block[None, :] if rows["a"].iat[0] != rows["b"].iat[0] else np.ones(n.shape, bool)
    i, j = np.nonzero(np.triu(across & (n > 0), 1))
    sums = {"n": n, "sx": x.T @ held, "sy": held.T @ x, "sxx": (x * x).T @ held, "syy": held.T @ (x * x), "sxy": x.T @ x}
    return pd.DataFrame({"symbol_a": wide.columns[i], "symbol_b": wide.columns[j]} | {name: m[i, j] for name, m in sums.items()})


def return_correlation(returns: DataFrame, min_common: int = 30) -> DataFrame:
    """Pearson correlation of bar returns for every symbol pair with enough common bars.

    Symbols are dealt into blocks of about ``BLOCK_SYMBOLS``. For every two
    blocks and day of bars, one small matrix product gives the sums of all
    their pairs, which are then added up over the days. No rows are made per
    pair and bar, and no task holds more than two blocks.
    """
    # Centred returns keep the sums of squares exact; the window shares the partitioning of the returns.
    mean = F.avg("bar_return").over(Window.partitionBy("symbol"))
    centred = returns.where(F.col("bar_return").isNotNull()).select("symbol", "window_start", (F.col("bar_return") - mean).alias("bar_return"))
    blocks = -(-returns.select("symbol").distinct().count() // BLOCK_SYMBOLS) or 1
    block, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = centred.select("*", block, utc_date("window_start").alias("day")).select("*", other) \
        .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other")
    schema = "symbol_a string, symbol_b string, n double, sx double, sy double, sxx double, syy double, sxy double"
    pairs = dealt.groupBy("a", "b", "day").applyInPandas(_pair_sums, schema)
    sums = pairs.groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    # Of a constant series only rounding errors of its squares are left.
    varies = (vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy"))
    return sums.where((F.col("n") >= min_common) & varies).select(
        "symbol_a", "symbol_b", F.col("n").cast("long").alias("n"), (cov / F.sqrt(vx * vy)).alias("correlation"))


def symbol_clusters(spark: SparkSession, trades: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster symbols by the shape of their average intraday return path with k-means.

    Each symbol's feature vector is its mean share of session volume and its
    mean log return per five-minute slot, z-scored per symbol so that level
    and scale do not matter, only shape. k-means runs in Spark ML.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    t = _session_trades(trades)
    order = F.struct("trade_timestamp", "price", "volume")
    slot_px = t.groupBy("symbol", "day", "slot").agg(F.min_by("price", order).alias("o"), F.max_by("price", order).alias("c"))
    slot_ret = slot_px.where((F.col("o") > 0) & (F.col("c") > 0)).select(
        "symbol", "slot", F.log(F.col("c").cast("double") / F.col("o").cast("double")).alias("r"))
    mean_ret = slot_ret.groupBy("symbol", "slot").agg(F.avg("r").alias("r"))
    per_symbol = mean_ret.groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct("slot", "r"))).alias("_m"),
                                                F.count(F.lit(1)).alias("slots_traded"))
    vec = F.array(*[F.coalesce(F.col("_m")[F.lit(i)], F.lit(0.0)) for i in range(SLOTS)])
    feats = per_symbol.select("symbol", "slots_traded", vec.alias("_v"))
    mean = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(SLOTS))
    feats = feats.withColumn("_mu", mean)
    sd = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mu")) * (x - F.col("_mu"))) / F.lit(float(SLOTS)))
    feats = feats.withColumn("_sd", sd).withColumn(
        "_z", F.transform("_v", lambda x: F.when(F.col("_sd") > 0, (x - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))))
    feats = feats.withColumn("features", array_to_vector("_z")).cache()
    n = feats.count()
    if n == 0:
        return spark.createDataFrame([], "symbol string, cluster int, slots_traded bigint")
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select("symbol", F.col("cluster").cast("int").alias("cluster"), "slots_traded")

