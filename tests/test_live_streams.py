"""Running streams that are stopped and restarted, bars published once, and alerts."""

import os
import signal
import threading
import time
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickframe.operators import bars as B
from tickframe.operators import reactions as R
from tickframe.plans import ingest, market, streams
from tickframe.sources.tables import read_table
from tickframe.streaming import early
from tickframe.streaming.stopping import allow_streams


@pytest.fixture(autouse=True)
def streams_allowed():
    yield
    allow_streams()


def land(tables_dir, table, folder, keep):
    """Write the rows of each landing for which ``keep`` holds as a file of its own."""
    rows = pq.read_table(f"{tables_dir}/{table}.parquet")
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    ids = rows["landing_id"].to_pylist()
    for i, landing in enumerate(sorted(set(ids))):
        if keep(i):
            pq.write_table(rows.filter([x == landing for x in ids]), f"{folder}/{table}.parquet/{landing}.parquet")


def test_a_running_stream_stops_on_a_signal_and_loses_nothing(spark, small_dir, tmp_path):
    frames = pq.read_table(f"{small_dir}/trade_frames.parquet")
    folder = tmp_path / "trade_frames.parquet"
    folder.mkdir()
    (tmp_path / "trade_ticks.parquet").symlink_to(f"{small_dir}/trade_ticks.parquet")
    part = lambda i: pq.write_table(frames.slice(i * frames.num_rows // 3, frames.num_rows // 3 + 2), folder / f"{i}.parquet")
    part(0)
    store = tmp_path / "kept" / "trades"

    def land_and_stop():
        while not list(store.rglob("batch=*")):
            time.sleep(0.2)
        part(1)
        while len({p.name for p in store.rglob("batch=*")}) < 2:
            time.sleep(0.2)
        os.kill(os.getpid(), signal.SIGTERM)

    other = threading.Thread(target=land_and_stop)
    other.start()
    streams.trade_ingest_stream(spark, str(tmp_path), root=str(tmp_path / "kept"), every_seconds=1)
    other.join()
    assert not spark.streams.active
    allow_streams()
    part(2)
    key = lambda r: (r.symbol, r.trade_timestamp, r.price, r.volume, tuple(r.conditions or []))
    streamed = streams.trade_ingest_stream(spark, str(tmp_path), root=str(tmp_path / "kept"))
    assert sorted(map(key, streamed.collect())) == sorted(map(key, ingest.trade_ingest_batch(spark, small_dir).collect()))


def expected_closed_bars(rows, delay=timedelta(minutes=10), width=timedelta(minutes=5)):
    """File by file, as the rule for closing a bar says."""
    files = defaultdict(list)
    for r in rows:
        files[r["landing_id"]].append(r)
    order = sorted((min(r["landed_at"] for r in own), landing) for landing, own in files.items())
    latest, trades, seen, closed, late = None, defaultdict(list), set(), {}, defaultdict(int)
    for landed_at, landing in order:
        for r in files[landing]:
            trade = (r["trade_timestamp"], r["price"], r["volume"])
            if (r["symbol"], trade) not in seen:
                seen.add((r["symbol"], trade))
                start = trade[0] - timedelta(minutes=trade[0].minute % 5, seconds=trade[0].second, microseconds=trade[0].microsecond)
                if latest is not None and start + width + delay <= latest:
                    late[r["symbol"], start] += 1
                else:
                    trades[r["symbol"], start].append(trade)
        latest = max([r["trade_timestamp"] for r in files[landing]] + ([latest] if latest else []))
        for key in [k for k in trades if k[1] + width + delay <= latest]:
            closed[key] = (landed_at, sorted(trades.pop(key)))
    out = {}
    for key, (landed_at, own) in closed.items():
        prices, volume = [t[1] for t in own], sum(t[2] for t in own)
        vwap = sum(Fraction(t[1]) * Fraction(t[2]) for t in own) / Fraction(volume) if volume else None
        out[key] = (prices[0], prices[-1], max(prices), min(prices), volume, len(own), vwap, landed_at, late[key])
    return out


@pytest.mark.parametrize("runs", [1, 4])
def test_bars_are_published_once_with_the_trades_landed_by_then(spark, small_dir, tmp_path, runs):
    rows = [r for r in read_table(spark, small_dir, "trade_landings").collect()]
    order = {landing: i for i, landing in enumerate(r["landing_id"] for r in read_table(spark, small_dir, "trade_landings").groupBy("landing_id").agg(
        {"landed_at": "min"}).orderBy("min(landed_at)", "landing_id").collect())}
    ids = sorted(order)
    for run in range(runs):
        land(small_dir, "trade_landings", tmp_path, lambda i: order[ids[i]] * runs // len(ids) == run)
        bars = streams.closed_trade_bars(spark, str(tmp_path), root=str(tmp_path / "kept"))
    want, got = expected_closed_bars(rows), bars.collect()
    assert len(got) == len(want) > 0
    for r in got:
        *values, vwap, closed_at, late = want[r["symbol"], r["window_start"]]
        assert [r["open_price"], r["close_price"], r["high_price"], r["low_price"], r["total_volume"], r["trade_count"]] == values
        assert (r["closed_at"], r["late_trades"]) == (closed_at, late)
        assert r["vwap"] is None and vwap is None or abs(Fraction(r["vwap"]) - vwap) <= Fraction(1, 20000)


def test_live_feeds_end_as_batch_runs_do_whatever_order_files_land_in(spark, small_dir, tmp_path):
    root = str(tmp_path / "kept")
    for run in range(2):
        for table in ("live_frames", "live_responses"):
            land(small_dir, table, tmp_path / "files", lambda i: i % 2 != run)
        rows = streams.live_feed_reactions(spark, small_dir, str(tmp_path / "files"), root)
    batch = tmp_path / "batch"
    batch.mkdir()
    for name, table in (("trade_frames", "live_frames"), ("news_responses", "live_responses"), ("trade_ticks",) * 2, ("news_articles",) * 2, ("watchlist",) * 2):
        (batch / f"{name}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    (tmp_path / "tables").mkdir()
    ingest.trade_ingest_batch(spark, str(batch)).write.parquet(str(tmp_path / "tables" / "trade_ticks.parquet"))
    ingest.news_ingest_batch(spark, str(batch)).write.parquet(str(tmp_path / "tables" / "news_articles.parquet"))
    want = market.news_trade_windows(spark, str(tmp_path / "tables"))
    assert rows.columns == want.columns
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, want.collect()))
    assert want.count() > read_table(spark, small_dir, "news_articles").count()


def land_in_time(tables_dir, table, column, folder, parts=3):
    """Write a table as files of successive times, so that no row is late."""
    rows = pq.read_table(f"{tables_dir}/{table}.parquet").sort_by(column)
    os.makedirs(f"{folder}/{table}.parquet")
    times = pd.Series(rows[column].to_pandas()).dt.tz_localize(None)
    edges = [pd.Timestamp("2026-01-01"), *(pd.Timestamp("2026-03-02") + pd.Timedelta(days=2 * i) for i in range(1, parts)), pd.Timestamp("2027-01-01")]
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        pq.write_table(rows.filter(((times >= start) & (times < end)).tolist()), f"{folder}/{table}.parquet/{i}.parquet")
        os.utime(f"{folder}/{table}.parquet/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_early_results_equal_the_final_ones_once_the_watermark_has_passed(spark, small_dir, tmp_path):
    land_in_time(small_dir, "trade_ticks", "trade_timestamp", tmp_path)
    land_in_time(small_dir, "news_articles", "published_at", tmp_path)
    trades, news = (read_table(spark, small_dir, name) for name in ("trade_ticks", "news_articles"))
    last_trade, last_news = trades.agg({"trade_timestamp": "max"}).first()[0], news.agg({"published_at": "max"}).first()[0]
    delay = timedelta(minutes=10)
    rows = lambda df: sorted(map(tuple, df.collect()))
    bars = streams.early_trade_bars(spark, str(tmp_path))
    final = B.trade_summaries(trades)
    assert bars.columns == final.columns
    assert rows(bars) == [r for r in rows(final) if r[2] <= last_trade - delay]
    found, want = rows(streams.early_news_reactions(spark, str(tmp_path))), rows(R.news_trade_windows(news, trades))
    seen = min(last_trade, last_news) - delay
    assert set(found) <= set(want) and len(found) == len(set(found))
    assert {r for r in want if r[2] + timedelta(minutes=75) < seen} <= set(found)


def test_articles_meet_trades_hour_by_hour_in_early_reactions(spark, small_dir):
    news, trades = (read_table(spark, small_dir, name) for name in ("news_articles", "trade_ticks"))
    plan = early.early_reactions(news, trades)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_near_hour" in line.split("]")[0] for line in joins)
