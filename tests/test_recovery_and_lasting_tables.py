"""Repairs of the trade store and hourly runs on lasting tables continue from what earlier runs left."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tickframe.operators import news_ingest, trade_ingest
from tickframe.plans import curation, ingest
from tickframe.schemas import TRADES
from tickframe.sources.sinks import read_written
from tickframe.sources.tables import read_table


def test_second_repair_finds_nothing_lost(spark, small_dir, tmp_path):
    landings, stored = read_table(spark, small_dir, "trade_landings"), read_table(spark, small_dir, "trade_ticks")
    path = str(tmp_path / "repaired")
    first = ingest.repair_trade_store(spark, landings, stored, path)
    lost = first.where("side = 'landed'").count()
    assert lost == read_written(spark, path, TRADES).count() > 0
    second = ingest.repair_trade_store(spark, landings, stored, path)
    assert second.exceptAll(first.where("side = 'stored'")).count() == 0
    assert second.count() == first.count() - lost
    assert read_written(spark, path, TRADES).count() == lost


def test_no_landed_files_give_no_differences(spark, small_dir):
    landings, stored = read_table(spark, small_dir, "trade_landings"), read_table(spark, small_dir, "trade_ticks")
    assert trade_ingest.one_sided_trades(landings.limit(0), stored).count() == 0


def test_repeated_runs_on_lasting_tables_change_nothing(spark, small_dir, tmp_path):
    hours = dict(first_run="2026-03-04T15:00", last_run="2026-03-04T16:00", root=str(tmp_path / "tables"))
    rows = lambda: sorted(map(str, curation.curate_lasting_tables(spark, small_dir, **hours).collect()))
    first = rows()
    assert any("2026, 3, 4, 15, 0" in r for r in first) and any("2026, 3, 4, 16, 0" in r for r in first)
    assert rows() == first


def test_hourly_runs_share_sums_of_the_trades_they_see(spark, tmp_path):
    curation.checkpoint_dir(spark)
    start = datetime(2026, 3, 4, 12, tzinfo=timezone.utc)
    stored_after = [timedelta(seconds=5), timedelta(hours=1), timedelta(hours=3, minutes=30), None]
    rows = [("AB"[i % 2], Decimal(100 + i * 37 % 11), Decimal(i % 5), at := start + timedelta(minutes=7 * (i // 3) - 1440 * (i % 4)), wait and at + wait)
            for i in range(240) for wait in [stored_after[i * 7 % 4]]]
    rows.append(("A", Decimal(99), Decimal(1), start + timedelta(hours=2), start + timedelta(hours=3)))  # stored as a run begins
    trades = spark.createDataFrame(rows, "symbol string, price decimal(12,4), volume decimal(18,4), trade_timestamp timestamp, ingested_at timestamp")
    news = spark.createDataFrame([(1, "A", "made up", start)], "article_id long, symbol string, headline string, published_at timestamp")
    trades.write.parquet(str(tmp_path / "trades"))
    trades = spark.read.parquet(str(tmp_path / "trades"))
    sums = curation.run_sums(trades, start + timedelta(hours=2), start + timedelta(hours=4), bar_minutes=7)
    for hour in (2, 3, 4):
        as_of = start + timedelta(hours=hour)
        seen = trades.where(F.col("ingested_at") <= F.lit(as_of))
        for shared, own in [(sums.recent_bars(as_of), curation.recent_bars(seen, as_of, bar_minutes=7)),
                            (sums.recent_daily(news, as_of), curation.recent_daily(seen, news, as_of))]:
            assert shared.columns == own.columns and [t for _, t in shared.dtypes] == [t for _, t in own.dtypes]
            assert sorted(map(str, shared.collect())) == sorted(map(str, own.collect())) != []
            assert not shared.inputFiles() or not any("trades" in f for f in shared.inputFiles())  # the trades aren't read again


def test_decoded_numbers_are_as_written(spark):
    payload = r'{"type":"trade","data":[{"s":"A\"1","p":12.50,"v":1e2,"t":-0.10,"c":["1","2"]},{"s":"#7","p":"#7","v":7,"t":null}]}'
    frames = spark.createDataFrame([(1, datetime(2026, 3, 2), payload)], "frame_seq long, received_at timestamp, payload string")
    rows = trade_ingest.trade_elements(frames, as_written=True).orderBy("pos").select("s", "p", "v", "t", "c").collect()
    assert [tuple(r) for r in rows] == [('A"1', "12.50", "1e2", "-0.10", ["1", "2"]), ("#7", "#7", "7", None, None)]


def test_archived_element_carries_only_the_queried_symbol(spark):
    row = (5, "BBB", datetime(2026, 3, 2), '{"_symbol":"AAA","id":5,"related":"AAA,BBB"}', 1, 1, 0)
    normalized = spark.createDataFrame([row], "article_id long, symbol string, fetched_at timestamp, raw_json string, _rank int, response_id long, pos int")
    text = news_ingest.archive_rows(normalized).select(F.col("article_json")).first()[0]
    assert json.loads(text, object_pairs_hook=list) == [("_symbol", "BBB"), ("id", 5), ("related", "AAA,BBB")]
