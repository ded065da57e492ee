"""Incremental curation: hourly refresh of bars, reaction rows and daily rows, then reports.

Each refresh recomputes only a recent slice and merges it into its table by
key: bars and daily rows are upserted (rewriting only the date partitions
they touch), reaction rows are appended once per article. Cutoffs are
floored to the bar or day they fall in, so the oldest refreshed bar or day is
rebuilt from all of its trades (``align=False`` keeps the unaligned cutoff).
Reaction rows wait until their post window has closed, so they are never
frozen half-filled (``wait_for_close=False`` processes every pending article).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, as_instant, at_or_after, at_or_before, before, epoch_us, floor_us,
    instant_lit, instant_us,
)
from tickframe.operators import bars as B
from tickframe.operators.filters import lookback_cutoff_us
from tickframe.operators import daily as D
from tickframe.operators import quality as Q
from tickframe.operators import reactions as R
from tickframe.schemas import BARS, DAILY, REACTIONS
from tickframe.session import checkpoint_dir, prepare, scratch_path
from tickframe.sources.sinks import overwrite_partitions, path_exists, read_written
from tickframe.sources.tables import read_table

# Instant at which reports and refreshes are evaluated when no as_of is given
# and the session sets no ``tickframe.as_of``: the close of the hourly run of
# Wednesday 2026-03-04 15:02:30 UTC in the stored trading week.
DEFAULT_AS_OF = "2026-03-04T15:02:30+00:00"

# How far back a refresh recomputes bars and daily rows.
BAR_LOOKBACK_MINUTES = 120
DAY_LOOKBACK_DAYS = 2

BAR_KEYS = ["symbol", "window_start", "window_end"]
DAILY_KEYS = ["symbol", "event_date"]


def resolve_as_of(spark: SparkSession, as_of: datetime | str | None = None) -> datetime | str:
    if as_of is not None:
        return as_of
    return spark.conf.get("tickframe.as_of", None) or DEFAULT_AS_OF


def bar_cutoff_us(as_of: datetime | str, lookback_minutes: int, bar_minutes: int, align: bool) -> int:
    return lookback_cutoff_us(as_of, lookback_minutes, bar_minutes if align else None)


def day_cutoff_us(as_of: datetime | str, lookback_days: int, align: bool) -> int:
    return lookback_cutoff_us(as_of, lookback_days * 24 * 60, 24 * 60 if align else None)


def recent_bars(trades: DataFrame, as_of, lookback_minutes: int = BAR_LOOKBACK_MINUTES, bar_minutes: int = 5,
                align: bool = True) -> DataFrame:
    """Bars recomputed from trades at or after the cutoff, stamped ``created_at = as_of``."""
    cut = bar_cutoff_us(as_of, lookback_minutes, bar_minutes, align)
    recent = trades.where(at_or_after("trade_timestamp", cut))
    return B.trade_summaries(recent, bar_minutes).withColumn("created_at", instant_lit(as_of))


def recent_daily(trades: DataFrame, news: DataFrame, as_of, lookback_days: int = DAY_LOOKBACK_DAYS, align: bool = True) -> DataFrame:
    cut = day_cutoff_us(as_of, lookback_days, align)
    t = trades.where(at_or_after("trade_timestamp", cut))
    n = news.where(at_or_after("published_at", cut))
    return D.company_events(t, n).withColumn("created_at", instant_lit(as_of))


@dataclass(frozen=True)
class RunSums:
    """Trades summed up once for several hourly runs: per bar and per day, in parts by the run that sees them first."""

    bars: DataFrame
    days: DataFrame
    bar_minutes: int

    def recent_bars(self, as_of) -> DataFrame:
        """``recent_bars`` over the trades that the run at ``as_of`` sees."""
        cut = bar_cutoff_us(as_of, BAR_LOOKBACK_MINUTES, self.bar_minutes, align=True)
        sums = self.bars.where((F.col("_seen_us") <= instant_us(as_of)) & (F.col("_bar_us") >= cut))
        return B.summaries_of(B.merged_bar_sums(sums), self.bar_minutes).withColumn("created_at", instant_lit(as_of))

    def recent_daily(self, news: DataFrame, as_of) -> DataFrame:
        """``recent_daily`` over the trades that the run at ``as_of`` sees."""
        cut = day_cutoff_us(as_of, DAY_LOOKBACK_DAYS, align=True)
        sums = self.days.where((F.col("_seen_us") <= instant_us(as_of)) & (F.unix_date("event_date") >= cut // MICROS_PER_DAY))
        days = D.days_of(D.merged_day_sums(sums))
        return D.with_news(days, news.where(at_or_after("published_at", cut))).withColumn("created_at", instant_lit(as_of))


def run_sums(trades: DataFrame, first_run, last_run, bar_minutes: int = 5) -> RunSums:
    """Sum up what the hourly runs from ``first_run`` to ``last_run`` need, so that each doesn't read all recent trades again."""
    first = instant_us(first_run)
    seen = F.greatest(F.lit(first), F.lit(first) - floor_us(F.lit(first) - epoch_us("ingested_at"), MICROS_PER_HOUR))
    seen_trades = trades.where(at_or_before("ingested_at", instant_us(last_run))).withColumn("_seen_us", seen)
    recent = lambda cut: seen_trades.where(at_or_after("trade_timestamp", cut))
    return RunSums(
        B.bar_sums(recent(bar_cutoff_us(first_run, BAR_LOOKBACK_MINUTES, bar_minutes, align=True)), bar_minutes, "_seen_us").checkpoint(),
        D.day_sums(recent(day_cutoff_us(first_run, DAY_LOOKBACK_DAYS, align=True)), "_seen_us").checkpoint(), bar_minutes)


def upsert_partitions(spark: SparkSession, path: str, schema, fresh: DataFrame, keys: list[str],
                      part_col: str, part_expr) -> None:
    """Upsert ``fresh`` into the Parquet table at ``path``, rewriting only the partitions it touches.

    The fresh rows are checkpointed once (they feed the partition list and the
    merge), and the merged partitions are checkpointed before the overwrite
    because they are read from the same location.
    """
    fresh = fresh.withColumn(part_col, part_expr).checkpoint()
    full = T.StructType(list(schema.fields) + [T.StructField(part_col, T.DateType())])
    current = read_written(spark, path, full)
    # The dates a refresh touches are few (its lookback); as literals they prune the partitions read.
    touched = [r[0] for r in fresh.select(part_col).distinct().collect()]
    if not touched:
        return
    kept = current.where(F.col(part_col).isin(touched)).join(fresh.select(*keys), keys, "left_anti")
    merged = kept.unionByName(fresh.select(*kept.columns)).checkpoint()
    overwrite_partitions(merged, path, [part_col])


def _seed(spark: SparkSession, rows: DataFrame, path: str, part_col: str | None, part_expr=None) -> None:
    if part_col:
        overwrite_partitions(rows.withColumn(part_col, part_expr), path, [part_col])
    else:
        rows.write.mode("overwrite").parquet(path)


def refresh_bar_table(spark: SparkSession, trades: DataFrame, path: str, as_of, lookback_minutes: int = BAR_LOOKBACK_MINUTES,
                      bar_minutes: int = 5, align: bool = True) -> None:
    store_bars(spark, recent_bars(trades, as_of, lookback_minutes, bar_minutes, align), path)


def store_bars(spark: SparkSession, fresh: DataFrame, path: str) -> None:
    upsert_partitions(spark, path, BARS, fresh, BAR_KEYS, "bar_date", F.to_date("window_start"))


def refresh_daily_table(spark: SparkSession, trades: DataFrame, news: DataFrame, path: str, as_of,
                        lookback_days: int = DAY_LOOKBACK_DAYS, align: bool = True) -> None:
    store_daily(spark, recent_daily(trades, news, as_of, lookback_days, align), path)


def store_daily(spark: SparkSession, fresh: DataFrame, path: str) -> None:
    upsert_partitions(spark, path, DAILY, fresh, DAILY_KEYS, "day", F.col("event_date"))


def new_reaction_rows(trades: DataFrame, news: DataFrame, reactions: DataFrame, as_of, pre_minutes: int = 15,
                      post_minutes: int = 60, wait_for_close: bool = True) -> DataFrame:
    """Reaction rows for pending articles (closed windows only by default), stamped ``created_at``.

    The trade scan is bounded by the pending articles' window span, so a
    refresh reads recent trades only.
    """
    pending = news.join(
        reactions.select(F.col("news_id").alias("article_id")).where(F.col("article_id").isNotNull()),
        "article_id", "left_anti")
    if wait_for_close:
        close_cut = instant_us(as_of) - post_minutes * MICROS_PER_MINUTE
        pending = pending.where(before("published_at", close_cut))
    t = trades_around(trades, pending, pre_minutes, post_minutes)
    return R.news_trade_windows(pending, t, pre_minutes, post_minutes).withColumn("created_at", instant_lit(as_of))


def trades_around(trades: DataFrame, articles: DataFrame, pre_minutes: int, post_minutes: int) -> DataFrame:
    """``trades`` from the first window opening to the last window close of ``articles``, read with one small aggregate."""
    span = articles.agg(F.min(epoch_us("published_at")).alias("lo"), F.max(epoch_us("published_at")).alias("hi")).first()
    if span["lo"] is None:
        return trades
    lo = span["lo"] - pre_minutes * MICROS_PER_MINUTE
    hi = span["hi"] + post_minutes * MICROS_PER_MINUTE
    return trades.where(at_or_after("trade_timestamp", lo) & at_or_before("trade_timestamp", hi))


# ------------------------------------------------------------------ jobs


def refresh_trade_summaries(spark: SparkSession, tables_dir: str, as_of=None, align: bool = True) -> DataFrame:
    """The bar table after an incremental refresh at ``as_of`` (2-hour lookback), read back."""
    prepare(spark)
    checkpoint_dir(spark)
    as_of = resolve_as_of(spark, as_of)
    path = scratch_path(spark, "bars")
    _seed(spark, read_table(spark, tables_dir, "bar_history"), path, "bar_date", F.to_date("window_start"))
    refresh_bar_table(spark, read_table(spark, tables_dir, "trade_ticks"), path, as_of, align=align)
    return read_written(spark, path, BARS)


def refresh_company_events(spark: SparkSession, tables_dir: str, as_of=None, align: bool = True) -> DataFrame:
    """The daily table after an incremental refresh at ``as_of`` (2-day lookback), read back."""
    prepare(spark)
    checkpoint_dir(spark)
    as_of = resolve_as_of(spark, as_of)
    path = scratch_path(spark, "daily")
    _seed(spark, read_table(spark, tables_dir, "daily_history"), path, "day", F.col("event_date"))
    refresh_daily_table(spark, read_table(spark, tables_dir, "trade_ticks"),
                        read_table(spark, tables_dir, "news_articles"), path, as_of, align=align)
    return read_written(spark, path, DAILY)


def refresh_reaction_table(spark: SparkSession, trades: DataFrame, news: DataFrame, path: str, as_of,
                           pre_minutes: int = 15, post_minutes: int = 60, wait_for_close: bool = True) -> DataFrame:
    """Append reaction rows for the pending articles to the table at ``path``; returns the appended rows.

    Pending is judged against the table as stored, so a second run at the
    same ``as_of`` appends nothing.
    """
    current = read_written(spark, path, REACTIONS)
    rows = new_reaction_rows(trades, news, current, as_of, pre_minutes, post_minutes, wait_for_close).checkpoint()
    rows.write.mode("append").parquet(path)
    return rows


def refresh_news_windows(spark: SparkSession, tables_dir: str, as_of=None, wait_for_close: bool = True) -> DataFrame:
    """Reaction rows appended by a refresh at ``as_of``; existing rows are left as they are."""
    prepare(spark)
    checkpoint_dir(spark)
    as_of = resolve_as_of(spark, as_of)
    path = scratch_path(spark, "reactions")
    _seed(spark, read_table(spark, tables_dir, "reaction_history"), path, None)
    rows = refresh_reaction_table(spark, read_table(spark, tables_dir, "trade_ticks"),
                                  read_table(spark, tables_dir, "news_articles"), path, as_of,
                                  wait_for_close=wait_for_close)
    return rows


def curate_hourly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One hourly run: refresh bars, reaction rows and daily rows, then the quality report over them."""
    prepare(spark)
    root = scratch_path(spark, "curated")
    start_tables(spark, tables_dir, root)
    return curate_tables(spark, read_table(spark, tables_dir, "trade_ticks"), read_table(spark, tables_dir, "news_articles"), root,
                         resolve_as_of(spark, as_of))


def start_tables(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Start the bar, daily and reaction tables under ``root`` from the stored history; tables that exist stay as they are."""
    for name, history, part_col, part_expr in [("bars", "bar_history", "bar_date", F.to_date("window_start")),
                                               ("daily", "daily_history", "day", F.col("event_date")),
                                               ("reactions", "reaction_history", None, None)]:
        if not path_exists(spark, f"{root}/{name}/_SUCCESS"):
            _seed(spark, read_table(spark, tables_dir, history), f"{root}/{name}", part_col, part_expr)


def curate_tables(spark: SparkSession, trades: DataFrame, news: DataFrame, root: str, as_of, bar_minutes: int = 5,
                  pre_minutes: int = 15, post_minutes: int = 60, sums: RunSums | None = None) -> DataFrame:
    """One run at ``as_of`` on the tables under ``root``, each continuing from what it holds; returns the quality report.

    ``sums`` holds the trades of this and other runs, summed up by ``run_sums``; without it they are read here.
    """
    checkpoint_dir(spark)
    store_bars(spark, sums.recent_bars(as_of) if sums else recent_bars(trades, as_of, bar_minutes=bar_minutes), f"{root}/bars")
    refresh_reaction_table(spark, trades, news, f"{root}/reactions", as_of, pre_minutes, post_minutes)
    store_daily(spark, sums.recent_daily(news, as_of) if sums else recent_daily(trades, news, as_of), f"{root}/daily")
    return Q.quality_report(trades, news, read_written(spark, f"{root}/bars", BARS),
                            read_written(spark, f"{root}/reactions", REACTIONS), as_of)


def curate_lasting_tables(spark: SparkSession, tables_dir: str, first_run: str = "2026-03-04T15:00:00+00:00",
                          last_run: str = "2026-03-04T22:00:00+00:00", root: str | None = None, bar_minutes: int = 5,
                          pre_minutes: int = 15, post_minutes: int = 60) -> DataFrame:
    """Hourly runs from ``first_run`` to ``last_run`` on the same tables; returns every row they hold in the end.

    A run sees only what was stored by its hour. The tables are kept under
    ``root`` (a new folder by default), each run's quality report in
    ``quality`` beside them.
    """
    prepare(spark)
    root = root or scratch_path(spark, "lasting")
    start_tables(spark, tables_dir, root)
    trades, news = read_table(spark, tables_dir, "trade_ticks"), read_table(spark, tables_dir, "news_articles")
    checkpoint_dir(spark)
    sums = run_sums(trades, first_run, last_run, bar_minutes)
    hour = as_instant(first_run)
    while hour <= as_instant(last_run):
        seen = at_or_before("ingested_at", instant_us(hour))
        report = curate_tables(spark, trades.where(seen), news.where(seen), root, hour, bar_minutes, pre_minutes, post_minutes, sums)
        overwrite_partitions(report.withColumn("run", F.lit(hour.strftime("%Y-%m-%dT%H"))), f"{root}/quality", ["run"])
        hour += timedelta(hours=1)
    no_article = F.lit(None).cast("long").alias("news_id")
    bars, daily, reactions = (read_written(spark, f"{root}/{name}", schema)
                              for name, schema in [("bars", BARS), ("daily", DAILY), ("reactions", REACTIONS)])
    return (bars.select(F.lit("trade_summaries").alias("table_name"), "symbol", F.col("window_start").alias("starts_at"), no_article,
                        "trade_count", "total_volume", "created_at")
            .union(reactions.select(F.lit("news_trade_windows"), "symbol", "published_at", "news_id", "post_trade_count",
                                    "post_total_volume", "created_at"))
            .union(daily.select(F.lit("company_events"), "symbol", F.col("event_date").cast("timestamp"), no_article, "trade_count",
                                "total_volume", "created_at")))


def pending_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.pending_news(read_table(spark, tables_dir, "news_articles"), read_table(spark, tables_dir, "reaction_history"))


def orphan_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.orphan_reactions(read_table(spark, tables_dir, "reaction_history"), read_table(spark, tables_dir, "news_articles"))


def quality_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    prepare(spark)
    return Q.quality_report(read_table(spark, tables_dir, "trade_ticks"), read_table(spark, tables_dir, "news_articles"),
                            read_table(spark, tables_dir, "bar_history"), read_table(spark, tables_dir, "reaction_history"),
                            resolve_as_of(spark, as_of))


def ingestion_health(spark: SparkSession, tables_dir: str, as_of=None, stale_minutes: int = 10) -> DataFrame:
    """Whether any trade was stored in the last ``stale_minutes``."""
    prepare(spark)
    return Q.ingestion_health(read_table(spark, tables_dir, "trade_ticks"), resolve_as_of(spark, as_of), stale_minutes)


def missing_symbols(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    prepare(spark)
    return Q.missing_symbols(read_table(spark, tables_dir, "watchlist"), read_table(spark, tables_dir, "trade_ticks"),
                             resolve_as_of(spark, as_of))


def ingestion_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.ingestion_gaps(spark, read_table(spark, tables_dir, "trade_ticks"), 10)


def late_trades_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.late_trades_missed(read_table(spark, tables_dir, "trade_ticks"), 2, 5)


def ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.ingest_latency_quantiles(read_table(spark, tables_dir, "trade_ticks"))


def trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.trade_size_quantiles(read_table(spark, tables_dir, "trade_ticks"))


def news_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.news_freshness(read_table(spark, tables_dir, "news_articles"))


def stale_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.stale_bars(read_table(spark, tables_dir, "bar_history"), read_table(spark, tables_dir, "trade_ticks"))


def history_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Q.history_reconciliation(read_table(spark, tables_dir, "daily_history"), read_table(spark, tables_dir, "bar_history"))
