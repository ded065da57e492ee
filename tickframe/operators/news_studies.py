"""Studies of how prices and volumes behave around news and while the market is closed.

Prices at an instant come from the as-of lookups and window volumes from the
cumulative sums of the reaction windows, so no study pairs an article with
the trades around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.decimals import from_units, pct_change_units, units
from tickframe.functions.joins import bounded_broadcast
from tickframe.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_us, utc_date
from tickframe.operators.asof import asof_trades
from tickframe.operators.news_analytics import named_symbols
from tickframe.operators.reactions import reaction_columns, window_sums

SESSION_OPEN_US = (14 * 60 + 30) * MICROS_PER_MINUTE
SESSION_CLOSE_US = 21 * 60 * MICROS_PER_MINUTE
_SLICES = 16


def _time_of_day(us: Column) -> Column:
    return F.pmod(us, F.lit(MICROS_PER_DAY))


def session_trades(trades: DataFrame) -> DataFrame:
    """Trades of the regular session, 14:30 (included) to 21:00 (excluded) UTC."""
    at = _time_of_day(epoch_us("trade_timestamp"))
    return trades.where((at >= SESSION_OPEN_US) & (at < SESSION_CLOSE_US))


def overnight_gaps(trades: DataFrame, news: DataFrame) -> DataFrame:
    """How each stock reopened against its last close, with the news that came in between.

    One row per symbol and session date but the first. A gap is matched with
    articles by the calendar days it touches, then by its exact bounds.
    """
    order = F.struct("trade_timestamp", "price", "volume")
    days = session_trades(trades).groupBy("symbol", utc_date("trade_timestamp").alias("session_date")).agg(
        F.min(order).alias("_open"), F.max(order).alias("_close"))
    by_date = Window.partitionBy("symbol").orderBy("session_date")  # one row per day
    gaps = days.select(
        "symbol", "session_date", F.lag("session_date").over(by_date).alias("prev_date"),
        F.lag("_close.price").over(by_date).alias("prev_close"), F.col("_open.price").alias("open_price"),
    ).where(F.col("prev_date").isNotNull())

    day_us = lambda date: F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
    touched = gaps.select("symbol", "session_date", "prev_date",
                          F.explode(F.sequence("prev_date", "session_date")).alias("_day"))
    dated = news.select("symbol", utc_date("published_at").alias("_day"), "published_at", "article_id", "headline")
    at = epoch_us("published_at")
    between = touched.join(dated, ["symbol", "_day"]).where(
        (at >= day_us("prev_date") + SESSION_CLOSE_US) & (at < day_us("session_date") + SESSION_OPEN_US))
    headlines = between.groupBy("symbol", "session_date").agg(
        F.count("*").alias("news_count"),
        F.sort_array(F.collect_list(F.struct("published_at", "article_id", "headline")), asc=False).alias("_news"))
    change = F.when(F.col("prev_close") > 0, pct_change_units(units("open_price"), units("prev_close")))
    return gaps.join(headlines, ["symbol", "session_date"], "left").select(
        "symbol", "session_date", "prev_date", "prev_close", "open_price", change.alias("gap_pct"),
        F.coalesce("news_count", F.lit(0)).cast("long").alias("news_count"), F.col("_news.headline").alias("headlines"))


def news_backtest(news: DataFrame, trades: DataFrame, hold_minutes: int = 60) -> DataFrame:
    """Results per day of following the first move after each article for ``hold_minutes``.

    A position opens at the first trade after the article was both published
    and stored, in the direction of the move since publication.
    """
    roles = F.array(
        F.struct(F.lit("published").alias("role"), epoch_us("published_at").alias("q_us")),
        F.struct(F.lit("known").alias("role"), epoch_us(F.greatest("published_at", "ingested_at")).alias("q_us")))
    known = news.where(F.col("ingested_at").isNotNull() & F.col("published_at").isNotNull())
    points = known.select("article_id", "symbol", F.explode(roles).alias("_q")).select(
        F.struct("article_id", "symbol", "_q.role").alias("pid"), "symbol", "_q.q_us")
    of = lambda role, column: F.max(F.when(F.col("pid.role") == role, F.col(column)))
    moves = asof_trades(points, trades).groupBy(F.col("pid.article_id").alias("article_id"), F.col("pid.symbol").alias("symbol")).agg(
        of("published", "prev_price").alias("before"), of("known", "next_us").alias("entry_us"), of("known", "next_price").alias("entry"))
    moves = moves.where((F.col("before") > 0) & (F.col("entry") > 0) & (F.col("before") != F.col("entry"))).checkpoint()
    exits = asof_trades(
        moves.select(F.struct("article_id", "before", "entry", "entry_us").alias("pid"), "symbol",
                     (F.col("entry_us") + hold_minutes * MICROS_PER_MINUTE).alias("q_us")), trades, ("prev",))
    gain = F.col("prev_price").cast("double") / F.col("pid.entry").cast("double") - 1
    positions = exits.select(utc_date(F.timestamp_micros("pid.entry_us")).alias("entry_date"),
                             F.when(F.col("pid.entry") > F.col("pid.before"), gain).otherwise(-gain).alias("gain"))
    return positions.groupBy("entry_date").agg(
        F.count("*").alias("positions"), F.count_if(F.col("gain") > 0).alias("wins"), F.avg("gain").alias("mean_return"))


def news_volume_surprise(news: DataFrame, trades: DataFrame, post_minutes: int = 60) -> DataFrame:
    """Volume after each article against the stock's usual volume at that time of day.

    The usual volume is a mean over windows at the same time on all other
    trading days. All days are laid over one another first, a trade shortly
    after midnight also counting as late on the day before; one lookup then
    sums the windows of all days, whatever their number.
    """
    span = post_minutes * MICROS_PER_MINUTE
    trading_days = bounded_broadcast(session_trades(trades).select("symbol", utc_date("trade_timestamp").alias("_day")).distinct())
    us = epoch_us("trade_timestamp")
    day, at = utc_date("trade_timestamp"), _time_of_day(us)
    starts = F.array(F.struct(day.alias("_day"), at.alias("_at")),
                     F.struct(F.when(at <= span, F.date_sub(day, 1)).alias("_day"), (at + MICROS_PER_DAY).alias("_at")))
    overlaid = (trades.select("symbol", "volume", F.explode(starts).alias("_s")).select("symbol", "volume", "_s.*")
                .join(trading_days, ["symbol", "_day"], "left_semi")
                .groupBy("symbol", "_at").agg(F.sum("volume").cast("decimal(30,4)").alias("volume"))
                .select("symbol", F.timestamp_micros("_at").alias("trade_timestamp"), F.lit(0).cast("decimal(12,4)").alias("price"), "volume"))

    counts = trading_days.groupBy("symbol").agg((F.count("*") - 1).alias("baseline_days"))
    articles = news.select(F.col("article_id").alias("news_id"), "symbol", "published_at", utc_date("published_at").alias("_day"),
                           epoch_us("published_at").alias("t_us")).join(trading_days, ["symbol", "_day"], "left_semi")
    own = window_sums(articles, trades, [(0, post_minutes)], ["news_id", "published_at"])
    every = window_sums(articles.withColumn("t_us", _time_of_day(F.col("t_us"))), overlaid, [(0, post_minutes)], ["news_id"],
                        bucket_us=MICROS_PER_MINUTE).select("news_id", F.col("post_vu_0").alias("_every"))
    usual = F.when(F.col("baseline_days") > 0, (F.col("_every") - F.col("post_vu_0")).cast("double") / 10_000 / F.col("baseline_days"))
    return (own.join(every, "news_id").join(counts, "symbol")
            .select("news_id", "symbol", "published_at", from_units(F.col("post_vu_0"), 18).alias("post_volume"), "baseline_days",
                    usual.alias("usual_volume"))
            .withColumn("volume_ratio", F.when(F.col("usual_volume") > 0, F.col("post_volume").cast("double") / F.col("usual_volume"))))


def market_adjusted_reactions(news: DataFrame, trades: DataFrame, watchlist: DataFrame, post_minutes: int = 60) -> DataFrame:
    """Each stock's return after an article, beyond the mean return of the other tracked symbols.

    Returns are looked up once per symbol and distinct time of publication,
    however many articles share it. They are summed as decimals, so that
    taking the article's own symbol out of the sum again is exact.
    """
    articles = news.select(F.col("article_id").alias("news_id"), "symbol", "published_at", epoch_us("published_at").alias("t_us"))
    tracked = watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    # Every time of publication meets every tracked symbol, in slices of the watchlist.
    sliced = bounded_broadcast(tracked.withColumn("_slice", F.pmod(F.hash("symbol"), F.lit(_SLICES))))
    times = articles.select("t_us").distinct().withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1))))
    wanted = (times.join(sliced, "_slice").select("symbol", "t_us", F.lit(True).alias("tracked"))
              .union(articles.select("symbol", "t_us", F.lit(False)))
              .groupBy("symbol", "t_us").agg(F.max("tracked").alias("tracked")))
    points = wanted.select("symbol", "t_us", "tracked", F.explode(F.array(F.lit(0), F.lit(post_minutes))).alias("after")).select(
        F.struct("symbol", "t_us", "tracked", "after").alias("pid"), "symbol",
        (F.col("t_us") + F.col("after").cast("long") * MICROS_PER_MINUTE).alias("q_us"))
    price = lambda after: F.max(F.when(F.col("pid.after") == after, F.col("prev_price")))
    prices = asof_trades(points, trades, ("prev",)).groupBy("pid.symbol", "pid.t_us", "pid.tracked").agg(
        price(0).alias("_from"), price(post_minutes).alias("_to")).where(F.col("_from") > 0)
    returns = prices.select("symbol", "t_us", "tracked", (F.col("_to").cast("double") / F.col("_from").cast("double") - 1).alias("symbol_return"))

    exact = F.col("symbol_return").cast("decimal(38,20)")
    market = returns.where("tracked").groupBy("t_us").agg(F.sum(exact).alias("_sum"), F.count("*").alias("_n"))
    others = F.coalesce("_n", F.lit(0)) - F.col("tracked").cast("long")
    rest = F.col("_sum") - F.when(F.col("tracked"), exact).otherwise(F.lit(0))
    return (articles.join(returns, ["symbol", "t_us"]).join(market, "t_us", "left")
            .withColumn("market_symbols", others.cast("long"))
            .withColumn("market_return", F.when(F.col("market_symbols") > 0, rest.cast("double") / F.col("market_symbols")))
            .select("news_id", "symbol", "published_at", "symbol_return", "market_return", "market_symbols",
                    (F.col("symbol_return") - F.col("market_return")).alias("abnormal_return")))


def news_spillover(news: DataFrame, trades: DataFrame, pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    """Whether news about one company also moves the others that its articles name.

    One row per directed pair of an article's own symbol and another it names,
    with the mean price change of both over articles where both have one.
    """
    named = named_symbols(news).select("article_id", F.col("symbol").alias("other_symbol"))
    pairs = news.select("article_id", "symbol", epoch_us("published_at").alias("t_us")).join(named, "article_id").where("symbol <> other_symbol")
    wanted = pairs.select("symbol", "t_us").union(pairs.select("other_symbol", "t_us")).distinct().withColumn("_symbol", F.col("symbol"))
    sums = window_sums(wanted.withColumn("_t", F.col("t_us")), trades, [(pre_minutes, post_minutes)], ["_symbol", "_t"])
    changes = sums.select("symbol", "t_us", *reaction_columns(0)).select("symbol", "t_us", "price_change_pct")
    both = (pairs.join(changes.withColumnRenamed("price_change_pct", "own"), ["symbol", "t_us"], "left")
            .join(changes.select(F.col("symbol").alias("other_symbol"), "t_us", F.col("price_change_pct").alias("other")),
                  ["other_symbol", "t_us"], "left"))
    measured = F.col("own").isNotNull() & F.col("other").isNotNull()
    mean = lambda value: F.sum(F.when(measured, value)).cast("double") / F.count_if(measured)
    together = (F.signum("own") * F.signum("other") > 0).cast("int")
    null_if_none = lambda value: F.when(F.count_if(measured) > 0, value)
    return both.groupBy("symbol", "other_symbol").agg(
        F.count("*").alias("articles"), F.count_if(measured).alias("measured"),
        null_if_none(mean(F.col("own"))).alias("mean_change_pct"), null_if_none(mean(F.col("other"))).alias("mean_other_change_pct"),
        null_if_none(mean(together)).alias("same_direction"))
