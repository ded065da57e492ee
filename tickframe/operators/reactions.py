"""Market reaction around news: trades before and after each article.

The pre window of an article published at ``t`` is ``[t - pre, t)`` and the
post window ``[t, t + post]``, closed at both ends. Window statistics are
differences of cumulative sums: with C(<x) the count, volume and notional of
a symbol's trades before x and C(<=x) those at or before x,

    pre  = C(<t) - C(<t - pre)        post = C(<=t + post) - C(<t)

Cumulative sums at the query instants come from one sorted pass per
(symbol, UTC hour) in which query instants are interleaved with that hour's
trades, plus the totals of all earlier hours from a per-(symbol, hour)
table. The work is linear in trades plus articles: no article is paired
with the trades of its window, a busy symbol is split by hour, and any
window length costs the same. Sums are exact integer-unit decimals, so the
differences are exact too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.decimals import from_units, pct_change_units, summed_units, vwap_change_pct, vwap_from_sums
from tickframe.functions.joins import bounded_broadcast
from tickframe.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_us, floor_us

_INT = T.DecimalType(38, 0)
# Sort rank of rows sharing one instant: "before x" queries, then trades, then "at or before x" queries.
_BEFORE, _TRADE, _AT_OR_BEFORE = 0, 1, 2


def _zero_int():
    return F.lit(0).cast(_INT)


def in_slices(trades: DataFrame, slices: DataFrame, bucket_us: int) -> DataFrame:
    """Trades in the time slices listed as ``symbol`` and slice start ``_h``; the list is broadcast after a size check."""
    sliced = trades.withColumn("_h", floor_us(epoch_us("trade_timestamp"), bucket_us))
    return sliced.join(bounded_broadcast(slices.distinct()), ["symbol", "_h"], "left_semi").drop("_h")


def cumulative_at(points: DataFrame, trades: DataFrame, bucket_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Cumulative count, volume and notional of a symbol's trades up to each query instant.

    ``points`` has ``pid``, ``symbol``, ``q_us`` and ``inclusive``; the sums
    cover trades with time < q_us, or <= q_us when ``inclusive``. Returns
    ``pid``, ``cnt``, ``vu`` (1e-4 units), ``nu`` (1e-8 units); a point
    without an instant gets no row. ``bucket_us`` sets the time slice of the
    sorted pass: an hour keeps the per-bucket prefix table small; a minute
    bounds the rows one task sorts when a single symbol trades extremely often.
    """
    us = epoch_us("trade_timestamp")
    t = trades.select(
        "symbol", us.alias("_us"), floor_us(us, bucket_us).alias("_h"), F.lit(_TRADE).alias("_k"),
        F.lit(None).cast(points.schema["pid"].dataType).alias("pid"), F.lit(1).cast("long").alias("cnt"),
        F.col("volume").alias("v"), (F.col("price") * F.col("volume")).alias("n"))
    none = [F.lit(0).cast("long").alias("cnt"), *(F.lit(0).cast(t.schema[c].dataType).alias(c) for c in ("v", "n"))]
    p = points.where(F.col("q_us").isNotNull()).select(
        "symbol", F.col("q_us").alias("_us"), floor_us(F.col("q_us"), bucket_us).alias("_h"),
        F.when(F.col("inclusive"), F.lit(_AT_OR_BEFORE)).otherwise(F.lit(_BEFORE)).alias("_k"), "pid", *none)
    w = Window.partitionBy("symbol", "_h").orderBy("_us", "_k").rowsBetween(Window.unboundedPreceding, 0)
    ordered = t.unionByName(p).select(
        "pid", "symbol", "_h", "_k", F.sum("cnt").over(w).alias("_c"),
        F.sum("v").over(w).alias("_v"), F.sum("n").over(w).alias("_n"))
    # Sums turn into integer units only where they are asked for, not at every trade.
    in_hour = ordered.where(F.col("_k") != _TRADE).withColumns(
        {"_v": summed_units(F.col("_v")), "_n": summed_units(F.col("_n"), 8)})
    # Hour totals: a map-side combined aggregate over a column-pruned scan of the trades, which is
    # cheaper than sorting the shuffled rows a second time.
    hours = t.groupBy("symbol", "_h").agg(
        F.sum("cnt").alias("cnt"), summed_units(F.sum("v")).alias("vu"), summed_units(F.sum("n"), 8).alias("nu")).withColumn("_k", F.lit(1))
    wanted = in_hour.select("symbol", "_h").distinct().select(
        "symbol", "_h", F.lit(0).cast("long").alias("cnt"), _zero_int().alias("vu"), _zero_int().alias("nu"),
        F.lit(0).alias("_k"))
    # Totals of every earlier hour: hour rows sorted per symbol, query hours placed before their own hour's total.
    wh = Window.partitionBy("symbol").orderBy("_h", "_k").rowsBetween(Window.unboundedPreceding, 0)
    before = hours.unionByName(wanted).select(
        "symbol", "_h", "_k", F.sum("cnt").over(wh).alias("_pc"), F.sum("vu").over(wh).alias("_pv"),
        F.sum("nu").over(wh).alias("_pn")).where(F.col("_k") == 0).drop("_k")
    both = in_hour.join(before, ["symbol", "_h"], "left")
    return both.select(
        "pid", (F.col("_c") + F.coalesce(F.col("_pc"), F.lit(0).cast("long"))).alias("cnt"),
        (F.col("_v") + F.coalesce(F.col("_pv"), _zero_int())).cast(_INT).alias("vu"),
        (F.col("_n") + F.coalesce(F.col("_pn"), _zero_int())).cast(_INT).alias("nu"))


def window_sums(articles: DataFrame, trades: DataFrame, windows: list, keys: list[str],
                bucket_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Per article row, count, volume and notional in each window.

    ``keys`` must identify the rows of ``articles`` (they are compared
    null-safely); ``articles`` also needs ``symbol`` and ``t_us``.
    ``windows`` lists (pre, post) minutes, as integers or as per-row integer
    columns. Output columns per window i: ``pre_cnt_i``, ``pre_vu_i``,
    ``pre_nu_i``, ``post_cnt_i``, ``post_vu_i``, ``post_nu_i`` (zeros when
    empty). Every article row appears once, with or without trades nearby; a
    side whose size is NULL holds no trades. Trades in time slices that no
    window touches are left out before any sorting; differences of sums stay
    exact without them.
    """
    art = articles.select(*keys, "symbol", "t_us")
    minutes = lambda m: (m if isinstance(m, F.Column) else F.lit(m)).cast("long") * F.lit(MICROS_PER_MINUTE)
    queries = [F.struct(F.lit("mid").alias("role"), F.col("t_us").alias("q_us"), F.lit(False).alias("inclusive"))]
    for i, (pre, post) in enumerate(windows):
        queries.append(F.struct(F.lit(f"lo{i}").alias("role"), (F.col("t_us") - minutes(pre)).alias("q_us"),
                                F.lit(False).alias("inclusive")))
        queries.append(F.struct(F.lit(f"hi{i}").alias("role"), (F.col("t_us") + minutes(post)).alias("q_us"),
                                F.lit(True).alias("inclusive")))
    times = F.transform(F.array(*queries), lambda q: q.q_us)
    touched = art.select("symbol", F.explode(F.sequence(
        floor_us(F.array_min(times), bucket_us), floor_us(F.array_max(times), bucket_us), F.lit(bucket_us))).alias("_h"))
    trades = in_slices(trades, touched, bucket_us)
    pts = art.select(F.struct(*keys).alias("_key"), "symbol", F.explode(F.array(*queries)).alias("_q")).select(
        F.struct("_key", F.col("_q.role").alias("role")).alias("pid"), "symbol", "_q.q_us", "_q.inclusive")
    cum = cumulative_at(pts, trades, bucket_us).select(F.col("pid._key").alias("_key"), F.col("pid.role").alias("role"),
                                            "cnt", "vu", "nu")
    roles = ["mid"] + [f"{r}{i}" for i in range(len(windows)) for r in ("lo", "hi")]
    wide = cum.groupBy("_key").agg(*[
        F.max(F.when(F.col("role") == r, F.col(c))).alias(f"{c}_{r}") for r in roles for c in ("cnt", "vu", "nu")])
    keyed = art.withColumn("_key", F.struct(*keys))
    joined = keyed.join(wide, keyed["_key"].eqNullSafe(wide["_key"]), "left").drop(wide["_key"])
    out = [F.col(k) for k in keys] + [F.col("symbol"), F.col("t_us")]
    for i in range(len(windows)):
        for c in ("cnt", "vu", "nu"):
            mid, lo, hi = F.col(f"{c}_mid"), F.col(f"{c}_lo{i}"), F.col(f"{c}_hi{i}")
            zero = F.lit(0).cast("long") if c == "cnt" else _zero_int()
            pre = F.coalesce(mid - lo, zero)
            post = F.coalesce(hi - mid, zero)
            if c != "cnt":
                pre, post = pre.cast(_INT), post.cast(_INT)
            out += [pre.alias(f"pre_{c}_{i}"), post.alias(f"post_{c}_{i}")]
    return joined.select(*out)


def _bucket_join(articles: DataFrame, points: DataFrame, lo_us: int, hi_us: int, how: str) -> DataFrame:
    """Pairs of articles and trades with ``t + lo <= instant <= t + hi``, same symbol.

    An equi-join on (symbol, time bucket) with the exact range as an extra
    condition; buckets are as wide as the range, so an article touches at
    most two of them and each trade lies in exactly one.

    There are far more pairs than trades. The trades come first in the join,
    so that the pairs of one trade follow each other and its repeated values
    take little space where the pairs are stored.
    """
    width = hi_us - lo_us
    a = articles.withColumn(
        "_bucket",
        F.explode(F.sequence(floor_us(F.col("t_us") + F.lit(lo_us), width),
                             floor_us(F.col("t_us") + F.lit(hi_us), width), F.lit(width))))
    p = points.withColumn("_bucket", floor_us(F.col("rep_us"), width)).withColumnRenamed("symbol", "_psymbol")
    cond = (
        (a["symbol"] == p["_psymbol"]) & (a["_bucket"] == p["_bucket"])
        & (p["rep_us"] >= a["t_us"] + F.lit(lo_us)) & (p["rep_us"] <= a["t_us"] + F.lit(hi_us))
    )
    return p.join(a, cond, how).drop(p["_bucket"]).drop(a["_bucket"]).drop("_psymbol")


def reaction_columns(i: int, with_volume_change: bool = True) -> list:
    """Output columns of window i (counts, volumes, VWAPs, changes) from the sums of ``window_sums``."""
    pre_n, pre_v = F.col(f"pre_nu_{i}"), F.col(f"pre_vu_{i}")
    post_n, post_v = F.col(f"post_nu_{i}"), F.col(f"post_vu_{i}")
    pre_vwap = vwap_from_sums(pre_n, pre_v, zero_as="zero")
    post_vwap = vwap_from_sums(post_n, post_v, zero_as="zero")
    # Both unrounded VWAPs are positive exactly when notional and volume share a sign.
    pre_pos = (pre_v != 0) & (F.signum(pre_n) * F.signum(pre_v) > 0)
    post_pos = (post_v != 0) & (F.signum(post_n) * F.signum(post_v) > 0)
    price_change = F.when(pre_pos & post_pos, vwap_change_pct(pre_n, pre_v, post_n, post_v))
    cols = [
        F.col(f"pre_cnt_{i}").alias("pre_trade_count"),
        from_units(pre_v, 18).alias("pre_total_volume"),
        pre_vwap.alias("pre_vwap"),
        F.col(f"post_cnt_{i}").alias("post_trade_count"),
        from_units(post_v, 18).alias("post_total_volume"),
        post_vwap.alias("post_vwap"),
        price_change.cast(T.DecimalType(18, 4)).alias("price_change_pct"),
    ]
    if with_volume_change:
        vol_change = F.when((pre_v > 0) & (post_v != 0), pct_change_units(post_v, pre_v))
        cols.append(vol_change.cast(T.DecimalType(18, 4)).alias("volume_change_pct"))
    return cols


def news_trade_windows(news: DataFrame, trades: DataFrame, pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    """One reaction row per article: count, volume and VWAP before and after, and their changes."""
    art = news.select(F.col("article_id").alias("news_id"), "symbol", "published_at",
                      epoch_us("published_at").alias("t_us"))
    sums = window_sums(art, trades, [(pre_minutes, post_minutes)], ["news_id", "published_at"])
    return sums.select(
        "news_id", "symbol", "published_at",
        F.lit(pre_minutes).cast("int").alias("pre_window_minutes"),
        F.lit(post_minutes).cast("int").alias("post_window_minutes"),
        *reaction_columns(0),
    )


def multi_window_reactions(news: DataFrame, trades: DataFrame, widths: tuple[int, ...] = (5, 15, 30, 60)) -> DataFrame:
    """Reaction statistics at several symmetric window sizes from a single join.

    The join spans the widest window once; each width is a conditional sum
    over the same joined rows, and the widths are unpivoted at the end.
    """
    art = news.select(F.col("article_id").alias("news_id"), "symbol", "published_at",
                      epoch_us("published_at").alias("t_us"))
    windows = [(w, w) for w in widths]
    sums = window_sums(art, trades, windows, ["news_id", "published_at"])
    per_width = F.array(*[
        F.struct(F.lit(w).cast("int").alias("window_minutes"), *reaction_columns(i, with_volume_change=False))
        for i, w in enumerate(widths)
    ])
    return sums.select("news_id", "symbol", "published_at", F.explode(per_width).alias("r")).select(
        "news_id", "r.window_minutes", "symbol", "published_at",
        "r.pre_trade_count", "r.pre_total_volume", "r.pre_vwap",
        "r.post_trade_count", "r.post_total_volume", "r.post_vwap", "r.price_change_pct",
    )


def event_trades(news: DataFrame, trades: DataFrame, pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    """Every (article, trade) pair of the same symbol within the article's window, not aggregated."""
    art = news.select(F.col("article_id").alias("news_id"), "symbol", epoch_us("published_at").alias("t_us"))
    pts = trades.select("symbol", "trade_timestamp", "price", "volume", epoch_us("trade_timestamp").alias("rep_us"))
    pairs = _bucket_join(art, pts, -pre_minutes * MICROS_PER_MINUTE, post_minutes * MICROS_PER_MINUTE, "inner")
    offset = F.col("rep_us") - F.col("t_us")
    return pairs.select(
        "news_id", "trade_timestamp", "price", "volume", "symbol",
        F.when(offset < 0, F.lit("pre")).otherwise(F.lit("post")).alias("side"),
        F.floor(offset / F.lit(1000)).cast("long").alias("offset_ms"),
    )


def stale_reactions(history: DataFrame, trades: DataFrame) -> DataFrame:
    """Stored reaction rows whose values differ from a recomputation over the current trades.

    Fresh statistics depend only on (symbol, published_at, window sizes), so
    they are computed once per distinct such tuple, with the sizes taken as
    per-row window columns, and matched back null-safely; repeated rows are
    each compared.
    """
    spec = ["symbol", "published_at", "pre_window_minutes", "post_window_minutes"]
    distinct = history.select(*spec).distinct().withColumns(
        {"t_us": epoch_us("published_at"), "_symbol_key": F.col("symbol")})
    sums = window_sums(distinct, trades, [(F.col("pre_window_minutes"), F.col("post_window_minutes"))],
                       ["_symbol_key", "published_at", "pre_window_minutes", "post_window_minutes"])
    names = ["pre_trade_count", "pre_total_volume", "pre_vwap", "post_trade_count", "post_total_volume",
             "post_vwap", "price_change_pct", "volume_change_pct"]
    fresh = sums.select(*[F.col(c).alias("_f_" + c) for c in spec],
                        *[c.alias("fresh_" + n) for c, n in zip(reaction_columns(0), names)])
    cond = None
    for c in spec:
        e = history[c].eqNullSafe(fresh["_f_" + c])
        cond = e if cond is None else cond & e
    both = history.join(fresh, cond, "left")
    differs = None
    for c in names:
        d = ~F.col(c).eqNullSafe(F.col("fresh_" + c))
        differs = d if differs is None else differs | d
    return both.where(differs).select(
        "news_id", "created_at",
        F.col("post_trade_count").alias("stored_post_trade_count"),
        F.col("fresh_post_trade_count"),
        F.col("price_change_pct").alias("stored_price_change_pct"),
        F.col("fresh_price_change_pct"),
    )
