"""Streams fed in several landings, stopped and restarted, end equal to the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tickframe.functions import joins
from tickframe.operators import bars as B
from tickframe.operators import reactions as R
from tickframe.operators import trade_ingest as TI
from tickframe.plans import ingest, streams
from tickframe.schemas import BARS, REACTIONS, TRADES
from tickframe.sources.sinks import read_written
from tickframe.sources.tables import read_table, read_table_stream
from tickframe.streaming import pipelines as P


def land(src_file, dest_dir, name, parts, sort_key):
    """Split one table into ``parts`` files in arrival order; returns the file paths in landing order."""
    table = pq.read_table(src_file).sort_by(sort_key)
    n = table.num_rows
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        paths.append((os.path.join(folder, f"part-{i:03d}.parquet"), table.slice(lo, hi - lo)))
    return paths


def write(paths):
    for path, table in paths:
        pq.write_table(table, path)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="tickframe-stream-test-")


def test_trade_stream_restarts_without_loss_or_duplicates(spark, small_dir, work):
    files = land(f"{small_dir}/trade_frames.parquet", work, "trade_frames", 3, [("received_at", "ascending"), ("frame_seq", "ascending")])
    base = read_table(spark, small_dir, "trade_ticks")
    out, ck = f"{work}/out", f"{work}/ck"
    write(files[:2])
    run(P.trade_ingest_stream(spark, read_table_stream(spark, work, "trade_frames", 1), base, out, ck, drain=True))
    write(files[2:])
    run(P.trade_ingest_stream(spark, read_table_stream(spark, work, "trade_frames", 1), base, out, ck, drain=True))
    run(P.trade_ingest_stream(spark, read_table_stream(spark, work, "trade_frames", 1), base, out, ck, drain=True))
    key = lambda r: (r.symbol, r.trade_timestamp, r.price, r.volume, tuple(r.conditions or []))
    streamed = sorted(map(key, base.unionByName(read_written(spark, f"{out}/trades", TRADES)).collect()))
    batch = sorted(map(key, ingest.trade_ingest_batch(spark, small_dir).collect()))
    assert streamed == batch


def test_news_stream_loses_nothing(spark, small_dir, work):
    """Polls land in parts, midway through a drain, and after later polls."""
    table = pq.read_table(f"{small_dir}/news_responses.parquet")
    folder = os.path.join(work, "news_responses.parquet")
    os.makedirs(folder)
    base = read_table(spark, small_dir, "news_articles")
    wl = read_table(spark, small_dir, "watchlist")
    out, ck = f"{work}/out", f"{work}/ck"
    for n in range(4):
        pq.write_table(table.take(list(range((n * 3) % 4, table.num_rows, 4))), os.path.join(folder, f"part-{n:04d}.parquet"))
        run(P.news_ingest_stream(spark, read_table_stream(spark, work, "news_responses", 1), wl, base, out, ck, drain=True))
    streamed = base.unionByName(P.streamed_articles(spark, out)).drop("ingested_at")
    batch = ingest.news_ingest_batch(spark, small_dir).drop("ingested_at")
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    archived = ingest.read_news_archive(spark, f"{out}/archive").select("fetch_date", "symbol", "article_id", "fetched_at", "article_json")
    assert sorted(map(str, archived.collect())) == sorted(map(str, ingest.news_archive(spark, small_dir).collect()))
    refused = ingest.news_rejects(spark, small_dir).select("response_id", "pos", "article_id", "reason")
    assert sorted(map(str, P.streamed_rejects(spark, out).collect())) == sorted(map(str, refused.collect()))


def test_bar_stream_counts_late_trades(spark, small_dir, work):
    files = land(f"{small_dir}/trade_ticks.parquet", work, "trade_ticks", 4, [("ingested_at", "ascending")])
    bars, ck = f"{work}/bars", f"{work}/ck"
    for i in range(0, 4, 2):
        write(files[i:i + 2])
        run(P.bar_stream(spark, read_table_stream(spark, work, "trade_ticks", 1),
                         lambda: read_table(spark, work, "trade_ticks"), bars, ck, drain=True))
    got = read_written(spark, bars, BARS).select(*B.BAR_COLUMNS)
    want = B.trade_summaries(read_table(spark, small_dir, "trade_ticks"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_landed_files_in_any_order_and_repeated_give_the_same_bars(spark, small_dir, work):
    files = land(f"{small_dir}/trade_landings.parquet", work, "trade_landings", 4, [("landed_at", "descending")])
    again = [(path.replace("part-", "again-"), table) for path, table in files[:2]]
    for landing in (files[:3], files[3:] + again):
        write(landing)
        bars = streams.landed_trade_bars(spark, work, root=f"{work}/kept", max_files=2)
    trades = read_table(spark, small_dir, "trade_landings").select("symbol", "trade_timestamp", "price", "volume").distinct()
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, B.trade_summaries(trades, 5).collect()))


def test_reaction_stream_counts_trades_after_their_article(spark, small_dir, work):
    news_files = land(f"{small_dir}/news_articles.parquet", work, "news_articles", 2, [("ingested_at", "ascending")])
    trade_files = land(f"{small_dir}/trade_ticks.parquet", work, "trade_ticks", 3, [("ingested_at", "ascending")])
    table, ck = f"{work}/reactions", f"{work}/ck"
    write(news_files)
    write(trade_files[:1])

    def go():
        run(P.reaction_stream(spark, read_table_stream(spark, work, "news_articles", 1),
                              read_table_stream(spark, work, "trade_ticks", 1), lambda: read_table(spark, work, "news_articles"),
                              lambda: read_table(spark, work, "trade_ticks"), table, ck, drain=True))

    go()
    write(trade_files[1:])
    go()
    got = read_written(spark, table, REACTIONS).drop("created_at")
    want = R.news_trade_windows(read_table(spark, small_dir, "news_articles"), read_table(spark, small_dir, "trade_ticks"))
    assert got.count() == want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_trade_stream_earlier_copy_landing_later_wins(spark, work):
    import json
    from datetime import datetime

    import pyarrow as pa

    from tickframe.schemas import TRADES as TRADE_SCHEMA

    def frame(seq, second, cond):
        # Made-up frame for the test: the same trade with different condition codes.
        payload = json.dumps({"type": "trade", "data": [{"s": "AAA", "p": 10.5, "v": 3, "t": 1704205800000, "c": [cond]}]})
        return {"frame_seq": seq, "received_at": datetime(2024, 1, 2, 14, 31, second), "payload": payload}

    schema = pa.schema([("frame_seq", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])
    folder = os.path.join(work, "trade_frames.parquet")
    os.makedirs(folder)
    base = spark.createDataFrame([], TRADE_SCHEMA)
    out, ck = f"{work}/out", f"{work}/ck"
    # The copy that arrived later lands first; the earlier-arriving copy lands in a later file.
    pq.write_table(pa.Table.from_pylist([frame(2, 30, "late")], schema=schema), os.path.join(folder, "part-0.parquet"))
    run(P.trade_ingest_stream(spark, read_table_stream(spark, work, "trade_frames", 1), base, out, ck, drain=True))
    pq.write_table(pa.Table.from_pylist([frame(1, 10, "early")], schema=schema), os.path.join(folder, "part-1.parquet"))
    run(P.trade_ingest_stream(spark, read_table_stream(spark, work, "trade_frames", 1), base, out, ck, drain=True))
    rows = read_written(spark, f"{out}/trades", TRADES).collect()
    assert [list(r.conditions) for r in rows] == [["early"]]


def test_trade_ingestion_spreads_its_shuffles_over_more_tasks_for_more_rows(spark, small_dir, work, monkeypatch):
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, new_trades = [], TI.new_trades

    def recorded(deduped, *args, **kwargs):
        parts.append(int(deduped.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return new_trades(deduped, *args, **kwargs)

    monkeypatch.setattr(TI, "new_trades", recorded)
    monkeypatch.setattr(joins, "SHUFFLE_ROWS", 500)
    stored = read_table(spark, small_dir, "trade_ticks")
    run(P.trade_ingest_stream(spark, read_table_stream(spark, small_dir, "trade_frames"), stored, f"{work}/out", f"{work}/ck", drain=True))
    ingest.trade_ingest_batch(spark, small_dir)
    assert len(parts) == 2 and min(parts) >= stored.count() / 500 > configured
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == configured
