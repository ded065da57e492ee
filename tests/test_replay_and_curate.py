"""Replay from the archives rebuilds what ingestion and curation produce; the hourly run reports."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import daily as D
from tickframe.operators import news_ingest as N
from tickframe.operators import reactions as R
from tickframe.operators import trade_ingest as TI
from tickframe.plans import curation, ingest, market, replay
from tickframe.schemas import ARTICLES
from tickframe.sources.sinks import read_written
from tickframe.sources.tables import read_table


def test_tables_rebuilt_from_the_archives_equal_ingestion(spark, small_dir, tmp_path):
    """Both archives are written once; then only they are read. The added trade is made up for the test."""
    read = lambda name: read_table(spark, small_dir, name)
    huge = '{"type":"trade","data":[{"s":"AAA","p":1.0001,"v":12345678901234.5678,"t":1772636400000,"c":["1"]}]}'
    frames = read("trade_frames").unionByName(spark.createDataFrame([(-1, datetime(2026, 3, 4, 15), huge)], read("trade_frames").schema))
    ranked = N.with_symbol_rank(N.explode_responses(read("news_responses")), read("watchlist"))
    normalized = N.normalize(ranked)
    trade_archive, news_archive, root = (str(tmp_path / name) for name in ("trade_archive", "news_archive", "tables"))
    ingest.archive_trades(spark, TI.trade_archive(frames), trade_archive)
    ingest.archive_news(spark, N.archive_rows(normalized), news_archive)
    replay.rebuild_tables(spark, trade_archive, news_archive, root)
    rebuilt = lambda name: spark.read.parquet(f"{root}/{name}")
    rows = lambda df: sorted(map(str, df.collect()))

    trades = TI.dedup_trades(TI.valid_trades(frames)).select(*TI.TRADE_COLUMNS, "conditions")
    assert rows(rebuilt("trades").drop("ingested_at")) == rows(trades)
    assert rebuilt("trades").where("volume = 12345678901234.5678").count() == 1
    articles = {r["article_id"]: r for r in N.first_valid_copies(normalized).collect()}
    found = {r["article_id"]: r for r in rebuilt("articles").drop("ingested_at").collect()}
    assert found.keys() == articles.keys()
    # An article that came back changed on its first day is archived as it came last.
    changed = {r["article_id"] for r in normalized.groupBy("article_id").agg(F.count_distinct("raw_json", "symbol").alias("n")).where("n > 1").collect()}
    assert len(changed) < len(articles)
    assert all(tuple(found[i]) == tuple(articles[i]) for i in articles if i not in changed)
    assert rows(rebuilt("bars")) == rows(B.trade_summaries(trades, 5))
    assert rows(rebuilt("reactions")) == rows(R.news_trade_windows(rebuilt("articles"), trades))
    assert rows(rebuilt("daily")) == rows(D.company_events(trades, rebuilt("articles")))


def test_articles_lost_from_the_store_come_back_from_the_archive(spark, small_dir, tmp_path):
    stored = read_table(spark, small_dir, "news_articles")
    ranked = N.with_symbol_rank(N.explode_responses(read_table(spark, small_dir, "news_responses")), read_table(spark, small_dir, "watchlist"))
    archive, path = str(tmp_path / "archive"), str(tmp_path / "repaired")
    ingest.archive_news(spark, N.archive_rows(N.normalize(ranked)), archive)
    first = {r["article_id"]: r for r in ingest.repair_news_store(spark, archive, stored, path).collect()}
    # Worked out again from the archive's files, line by line.
    copies = {}
    for file in (tmp_path / "archive").rglob("*.json"):
        for line in file.read_text().splitlines():
            row = json.loads(line)
            copies.setdefault(row["article_id"], []).append((row["fetched_at"], row["article_json"]))
    ids = {r["article_id"] for r in stored.collect()}
    assert {i for i, r in first.items() if r["side"] == "archived"} == copies.keys() - ids != set()
    assert {i for i, r in first.items() if r["side"] == "stored"} == ids - copies.keys()
    for i in copies.keys() - ids:
        article = json.loads(min(copies[i])[1])
        text = lambda name: article.get(name, "")
        assert (first[i]["symbol"], first[i]["headline"], first[i]["summary"], first[i]["source"], first[i]["url"], first[i]["category"]) == (
            article["_symbol"], article["headline"], text("summary"), text("source"), text("url"), text("category"))
    again = ingest.repair_news_store(spark, archive, stored, path).collect()
    assert {r["article_id"] for r in again} == ids - copies.keys()
    assert read_written(spark, path, ARTICLES).count() == len(copies.keys() - ids)


def test_curate_hourly_reports_one_row(spark, small_dir):
    rows = curation.curate_hourly(spark, small_dir).collect()
    assert len(rows) == 1
    assert rows[0].summary_count >= read_table(spark, small_dir, "bar_history").count()


def test_clusters_are_stable(spark, small_dir):
    a = sorted(map(tuple, market.symbol_clusters(spark, small_dir).collect()))
    b = sorted(map(tuple, market.symbol_clusters(spark, small_dir).collect()))
    assert a == b
