"""Reruns change nothing: appends add no rows, upserts rewrite the same rows, archives do not grow."""

import os

from pyspark.sql import functions as F

from tickframe.plans import curation, ingest
from tickframe.schemas import BARS, DAILY, REACTIONS, TRADES
from tickframe.session import scratch_path
from tickframe.sources.sinks import read_written
from tickframe.sources.tables import read_table

AS_OF = "2026-03-04T15:02:30+00:00"


def rows_of(df):
    return sorted(map(tuple, df.drop("created_at").collect()))


def test_second_bar_refresh_changes_nothing(spark, sf_dir):
    path = scratch_path(spark, "bars-test")
    curation._seed(spark, read_table(spark, sf_dir, "bar_history"), path, "bar_date", F.to_date("window_start"))
    trades = read_table(spark, sf_dir, "trade_ticks")
    curation.refresh_bar_table(spark, trades, path, AS_OF)
    first = rows_of(read_written(spark, path, BARS))
    curation.refresh_bar_table(spark, trades, path, AS_OF)
    assert rows_of(read_written(spark, path, BARS)) == first


def test_second_daily_refresh_changes_nothing(spark, sf_dir):
    path = scratch_path(spark, "daily-test")
    curation._seed(spark, read_table(spark, sf_dir, "daily_history"), path, "day", F.col("event_date"))
    trades, news = read_table(spark, sf_dir, "trade_ticks"), read_table(spark, sf_dir, "news_articles")
    curation.refresh_daily_table(spark, trades, news, path, AS_OF)
    first = rows_of(read_written(spark, path, DAILY))
    curation.refresh_daily_table(spark, trades, news, path, AS_OF)
    assert rows_of(read_written(spark, path, DAILY)) == first


def test_second_reaction_refresh_appends_nothing(spark, sf_dir):
    path = scratch_path(spark, "reactions-test")
    curation._seed(spark, read_table(spark, sf_dir, "reaction_history"), path, None)
    trades, news = read_table(spark, sf_dir, "trade_ticks"), read_table(spark, sf_dir, "news_articles")
    added = curation.refresh_reaction_table(spark, trades, news, path, AS_OF).count()
    assert added > 0
    assert curation.refresh_reaction_table(spark, trades, news, path, AS_OF).count() == 0
    assert read_written(spark, path, REACTIONS).count() == read_table(spark, sf_dir, "reaction_history").count() + added


def test_trade_ingest_rerun_adds_nothing_and_archive_does_not_grow(spark, sf_dir):
    out = scratch_path(spark, "ingest-test")
    base = read_table(spark, sf_dir, "trade_ticks")
    frames = read_table(spark, sf_dir, "trade_frames")
    from datetime import datetime, timezone

    sizes, reports = [], []
    # A retried batch (same label) replaces its own rows; a later run over the same frames inserts nothing.
    for label in ("batch-1", "batch-1", "batch-2"):
        ingest.ingest_trade_frames(spark, frames, base, f"{out}/trades", f"{out}/archive", f"{out}/quarantine",
                                   label, datetime.now(timezone.utc))
        sizes.append(read_written(spark, f"{out}/trades", TRADES).count())
        reports.append({r.run_at: r for r in spark.read.parquet(f"{out}/trades_counts").collect()})
    assert sizes[0] == sizes[1] == sizes[2] > 0
    last = max(reports[2].values(), key=lambda r: r.run_at)
    assert last.inserted == 0
    assert last.received == last.rejected + last.inserted + last.duplicates
    archived = spark.read.parquet(f"{out}/archive").count()
    assert archived == ingest.trade_archive(spark, sf_dir).count()


def test_news_archive_rewrite_replaces_copies(spark, sf_dir):
    from tickframe.operators import news_ingest as N

    path = scratch_path(spark, "news-archive-test")
    ranked = N.with_symbol_rank(N.explode_responses(read_table(spark, sf_dir, "news_responses")),
                                read_table(spark, sf_dir, "watchlist"))
    rows = N.archive_rows(N.normalize(ranked))
    ingest.archive_news(spark, rows, path)
    ingest.archive_news(spark, rows, path)
    assert spark.read.json(path).count() == rows.count()
    assert os.path.isdir(path)
