"""Training examples for models of market reaction, free of hindsight.

Every feature uses only trades and articles stored by the time its article was
stored. A trade is known from the later of its own time and its storage on, so
"the latest trade known at an instant" is a running maximum over trades in the
order in which they became known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.decimals import from_units
from tickframe.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_us, floor_us
from tickframe.operators.reactions import cumulative_at
from tickframe.schemas import PRICE, VOLUME


def running(events: DataFrame, points: DataFrame, totals: dict[str, Callable[[str], Column]], slice_us: int = MICROS_PER_HOUR) -> DataFrame:
    """``points`` (pid, symbol, us) with running maxima or sums over the symbol's ``events`` up to then.

    ``totals`` names columns of ``events`` (symbol, us, ...) and the function
    for each. Each gives two columns: ``<name>_own`` for the point's own slice
    of time and ``<name>_before`` for all earlier slices. Only a slice is sorted
    in one place, and one row for each slice after that.
    """
    sliced = lambda df: df.withColumn("_slice", floor_us(F.col("us"), slice_us))
    events, points = sliced(events), sliced(points)
    until = lambda *order: Window.partitionBy("symbol", *order[:-2]).orderBy(*order[-2:]).rowsBetween(Window.unboundedPreceding, 0)
    both = events.withColumn("_point", F.lit(0)).unionByName(points.withColumn("_point", F.lit(1)), allowMissingColumns=True)
    own = both.select("pid", "symbol", "_slice", "_point", *[f(n).over(until("_slice", "us", "_point")).alias(f"{n}_own") for n, f in totals.items()])
    # A slice's point row sorts before its total, so it sees earlier slices only.
    slices = events.groupBy("symbol", "_slice").agg(*[f(n).alias(n) for n, f in totals.items()]).withColumn("_total", F.lit(1)).unionByName(
        points.select("symbol", "_slice").distinct().withColumn("_total", F.lit(0)), allowMissingColumns=True)
    before = slices.select("symbol", "_slice", "_total", *[f(n).over(until("_slice", "_total")).alias(f"{n}_before") for n, f in totals.items()])
    return own.where("_point = 1").join(before.where("_total = 0"), ["symbol", "_slice"]).drop("_slice", "_point", "_total")


def _not_yet_known(articles: DataFrame, trades: DataFrame, within_us: int) -> DataFrame:
    """(article_id, unknown): volume traded up to ``within_us`` before each article was stored, but stored after it.

    Most trades are stored soon, so they meet articles in few minutes.
    """
    start, end = epoch_us("trade_timestamp"), F.least(epoch_us("ingested_at"), epoch_us("trade_timestamp") + within_us)
    late = trades.select("symbol", "volume", start.alias("_from"), F.coalesce(end, start + within_us).alias("_until")).where("_until > _from")
    minutes = F.sequence(floor_us(F.col("_from"), MICROS_PER_MINUTE), floor_us(F.col("_until"), MICROS_PER_MINUTE), F.lit(MICROS_PER_MINUTE))
    met = late.withColumn("_minute", F.explode(minutes)).join(articles.withColumn("_minute", floor_us(F.col("us"), MICROS_PER_MINUTE)), ["symbol", "_minute"])
    return met.where("us >= _from and us < _until").groupBy("article_id").agg(F.sum("volume").alias("unknown"))


def reaction_training_set(news: DataFrame, trades: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """One example per stored article with a positive latest price known when it was stored (``known_at``).

    Features: ``past_return`` and ``past_volume`` over the last
    ``horizon_minutes``, ``past_news`` (the symbol's other articles stored in
    the last day) and ``past_reaction`` (mean ``future_return`` of the symbol's
    examples whose horizon had passed). The label ``future_return`` is the
    return over the next ``horizon_minutes``. Articles without a storage time
    are left out, and trades without one are never known.
    """
    horizon = horizon_minutes * MICROS_PER_MINUTE
    articles = news.where("ingested_at is not null").select("article_id", "symbol", F.col("ingested_at").alias("known_at"), epoch_us("ingested_at").alias("us"))
    known = trades.where("ingested_at is not null").select(
        "symbol", F.greatest(epoch_us("trade_timestamp"), epoch_us("ingested_at")).alias("us"), F.struct("trade_timestamp", "price", "volume").alias("trade"))
    shifts = F.explode(F.array(*[F.lit(x) for x in (-1, 0, 1)])).alias("shift")
    asked = articles.select("article_id", "symbol", "us", shifts).select(F.struct("article_id", "shift").alias("pid"), "symbol", (F.col("us") + F.col("shift") * horizon).alias("us"))
    found = running(known, asked, {"trade": F.max}).select("pid.*", F.greatest("trade_own", "trade_before")["price"].alias("price"))
    price = lambda shift: F.max(F.when(F.col("shift") == shift, F.col("price")))
    prices = found.groupBy("article_id").agg(price(-1).alias("past"), price(0).alias("last_price"), price(1).alias("future")).where("last_price > 0")
    ratio = lambda a, b: F.col(a).cast("double") / F.col(b).cast("double") - 1
    examples = articles.join(prices, "article_id").withColumns({
        "past_return": F.when(F.col("past") > 0, ratio("last_price", "past")), "future_return": ratio("future", "last_price")})

    def between(rows: DataFrame, span_us: int, total: str) -> DataFrame:
        """(article_id, total): total of the symbol's ``rows`` in the ``span_us`` up to and including each article's storage."""
        ends = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("us").alias("q_us")), F.struct(F.lit(-1).alias("sign"), (F.col("us") - span_us).alias("q_us"))))
        points = articles.select("article_id", "symbol", ends.alias("e")).select(F.struct("article_id", "e.sign").alias("pid"), "symbol", "e.q_us", F.lit(True).alias("inclusive"))
        return cumulative_at(points, rows).groupBy("pid.article_id").agg(F.sum(F.col("pid.sign") * F.col(total)).alias(total))

    traded = between(trades, horizon, "vu")
    stored = articles.select("symbol", F.col("known_at").alias("trade_timestamp"), F.lit(0).cast(PRICE).alias("price"), F.lit(0).cast(VOLUME).alias("volume"))
    written = between(stored, MICROS_PER_DAY, "cnt")
    reactions = examples.select("symbol", (F.col("us") + horizon).alias("us"), F.col("future_return").alias("sum"), F.lit(1).alias("n"))
    past = running(reactions, examples.select(F.col("article_id").alias("pid"), "symbol", "us"), {"sum": F.sum, "n": F.sum}, MICROS_PER_DAY)
    both = lambda name: F.coalesce(f"{name}_own", F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))
    mean = past.select(F.col("pid").alias("article_id"), F.try_divide(both("sum"), both("n")).alias("past_reaction"))
    known_volume = from_units(F.col("vu"), 18) - F.coalesce("unknown", F.lit(0).cast(VOLUME))
    return examples.join(traded, "article_id").join(_not_yet_known(articles, trades, horizon), "article_id", "left").join(written, "article_id").join(mean, "article_id").select(
        "article_id", "symbol", "known_at", "last_price", "past_return", known_volume.cast(VOLUME).alias("past_volume"),
        (F.col("cnt") - 1).cast("long").alias("past_news"), "past_reaction", "future_return")
