"""Trade ingestion jobs against the plain-Python model of the feed rules."""

import json
import os
from collections import defaultdict

import pytest

import feed_model as M
from tickframe.functions import joins
from tickframe.plans import ingest

DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, M.rows(f"{d}/trade_frames.parquet")


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_decode(spark, tables):
    d, frames = tables
    got = {(r.frame_seq, r.pos, r.received_at, r.s, r.p, r.v, r.t, tuple(r.c) if r.c is not None else None)
           for r in ingest.trade_frame_decode(spark, d).collect()}
    want = {(e["frame_seq"], e["pos"], e["received_at"], e["s"], e["p"], e["v"], e["t"],
             tuple(e["c"]) if e["c"] is not None else None) for e in M.decoded(frames)}
    assert got == want


def test_rejects(spark, tables):
    d, frames = tables
    got = {tuple(r) for r in ingest.trade_rejects(spark, d).collect()}
    assert got == M.rejects(frames)


def test_dedup_first_arrival_wins(spark, tables):
    d, frames = tables
    got = {(r.symbol, r.trade_timestamp, r.price, r.volume): (list(r.conditions), r.frame_seq, r.pos)
           for r in ingest.trade_dedup(spark, d).collect()}
    want = {k: (c, o[1], o[2]) for k, (c, o) in M.dedup(frames).items()}
    assert got == want


def test_append_new_and_rerun_adds_nothing(spark, tables):
    d, frames = tables
    stored = {(r["symbol"], r["trade_timestamp"], r["price"], r["volume"]) for r in M.rows(f"{d}/trade_ticks.parquet")}
    want = {k for k in M.dedup(frames) if k not in stored}
    got = {(r.symbol, r.trade_timestamp, r.price, r.volume) for r in ingest.append_new_trades(spark, d).collect()}
    assert got == want
    after = ingest.trade_ingest_batch(spark, d)
    keys = [(r.symbol, r.trade_timestamp, r.price, r.volume) for r in after.collect()]
    assert len(keys) == len(set(keys)) == len(stored) + len(want)


def test_archive_keeps_every_parsed_element(spark, tables):
    d, frames = tables
    keep = {None, "symbol_too_long", "price_out_of_range", "volume_out_of_range"}
    want = set()
    for el in M.decoded(frames):
        if M.reason(el) in keep:
            (s, ts, _, _), conds = M.normalized(el)
            want.add((el["frame_seq"], el["pos"], s, float(el["p"]), float(el["v"]), ts, tuple(conds)))
    got = {(r.frame_seq, r.pos, r.symbol, r.price, r.volume, r.trade_timestamp, tuple(r.conditions))
           for r in ingest.trade_archive(spark, d).collect()}
    assert got == want


def test_ingest_counts(spark, tables):
    d, frames = tables
    stored = {(r["symbol"], r["trade_timestamp"], r["price"], r["volume"]) for r in M.rows(f"{d}/trade_ticks.parquet")}
    per = defaultdict(lambda: [0, 0, 0])
    for el in M.decoded(frames):
        m = el["received_at"].replace(second=0, microsecond=0)
        per[m][0] += 1
        if M.reason(el):
            per[m][1] += 1
    for key, (_, order) in M.dedup(frames).items():
        if key not in stored:
            per[order[0].replace(second=0, microsecond=0)][2] += 1
    want = {(m, a, b, c, a - b - c) for m, (a, b, c) in per.items()}
    got = {tuple(r) for r in ingest.ingest_counts(spark, d).collect()}
    assert got == want


def test_frame_replay_report(spark, tables):
    d, frames = tables
    per = defaultdict(lambda: [0, 0, 0, 0, 0])
    seen = set()
    for f, obj in sorted(M.parse_frames(frames), key=lambda x: (x[0]["received_at"], x[0]["frame_seq"])):
        h = _hour(f["received_at"])
        per[h][0] += 1
        if obj is not None and obj.get("type") == "ping":
            per[h][1] += 1
        if f["payload"] in seen:
            per[h][2] += 1
        seen.add(f["payload"])
        try:
            json.loads(f["payload"])
        except ValueError:
            per[h][4] += 1
    seen_keys = set()
    for key, _, order in sorted(M.valid(frames), key=lambda x: x[2]):
        if key in seen_keys:
            per[_hour(order[0])][3] += 1
        seen_keys.add(key)
    want = {(h,) + tuple(v) for h, v in per.items()}
    got = {tuple(r) for r in ingest.frame_replay_report(spark, d).collect()}
    assert got == want


def test_conflicting_copies(spark, tables):
    d, frames = tables
    groups = defaultdict(list)
    for key, conds, order in M.valid(frames):
        groups[key].append((order, tuple(conds)))
    want = set()
    for key, items in groups.items():
        variants = {c for _, c in items}
        if len(variants) >= 2:
            want.add((key[0], key[1], key[2], key[3], len(items), len(variants), min(items)[1]))
    got = {(r.symbol, r.trade_timestamp, r.price, r.volume, r.copies, r.variants, tuple(r.stored_conditions))
           for r in ingest.conflicting_trade_copies(spark, d).collect()}
    assert got == want


def test_frames_are_spread_by_the_text_they_hold(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARSE_TEXT_BYTES", 10_000)
    frames = spark.range(2000).selectExpr("id as frame_seq", "repeat('x', 100) as payload").coalesce(1)
    parts = joins.spread(frames, "payload", "frame_seq")
    assert parts.rdd.getNumPartitions() == max(20, spark.sparkContext.defaultParallelism)
    assert parts.count() == 2000
