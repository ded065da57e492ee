"""Market analytics without a plain-SQL statement, checked by brute force or by their laws."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

import feed_model as M
from tickframe.operators import profile
from tickframe.plans import curation, market


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rank_ok(values, q, got):
    """``got`` is a value of the group whose rank is within 0.01·n + 1 of q·n."""
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_trade_size_quantiles(spark, tables):
    trades = M.rows(f"{tables}/trade_ticks.parquet", ["symbol", "volume"])
    groups = defaultdict(list)
    for t in trades:
        groups[t["symbol"]].append(float(t["volume"]))
    got = {r.symbol: r for r in curation.trade_size_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for s, vs in groups.items():
        r = got[s]
        assert r.n == len(vs)
        assert math.isclose(r.mean_volume, sum(vs) / len(vs), rel_tol=1e-12)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vs, q, v)


def test_ingest_latency_quantiles(spark, tables):
    trades = M.rows(f"{tables}/trade_ticks.parquet", ["symbol", "trade_timestamp", "ingested_at"])
    groups = defaultdict(list)
    for t in trades:
        if t["ingested_at"] is not None:
            h = t["trade_timestamp"].replace(minute=0, second=0, microsecond=0)
            groups[(t["symbol"], h)].append((t["ingested_at"] - t["trade_timestamp"]).total_seconds() * 1000)
    got = {(r.symbol, r.hour): r for r in curation.ingest_latency_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        r = got[k]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert rank_ok([round(x, 3) for x in vs], q, round(v, 3))


def test_news_freshness(spark, tables):
    news = M.rows(f"{tables}/news_articles.parquet", ["source", "published_at", "ingested_at"])
    groups = defaultdict(list)
    for a in news:
        if a["ingested_at"] is not None:
            groups[a["source"]].append((a["ingested_at"] - a["published_at"]).total_seconds())
    got = {r.source: r for r in curation.news_freshness(spark, tables).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        r = got[k]
        assert r.n == len(vs)
        assert math.isclose(r.late_share, sum(v > 1800 for v in vs) / len(vs))
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            assert rank_ok([round(x, 6) for x in vs], q, round(v, 6))


def test_return_correlation(spark, tables):
    rets = defaultdict(dict)
    for r in market.bar_returns(spark, tables).collect():
        if r.bar_return is not None:
            rets[r.symbol][r.window_start] = r.bar_return
    want = {}
    syms = sorted(rets, key=lambda s: s.encode())
    for i, a in enumerate(syms):
        for b in syms[i + 1:]:
            common = sorted(set(rets[a]) & set(rets[b]))
            if len(common) < 30:
                continue
            x = np.array([rets[a][t] for t in common])
            y = np.array([rets[b][t] for t in common])
            if x.std() == 0 or y.std() == 0:
                continue
            want[(a, b)] = (len(common), float(np.corrcoef(x, y)[0, 1]))
    got = {(r.symbol_a, r.symbol_b): (r.n, r.correlation) for r in market.return_correlation(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n
        assert math.isclose(got[k][1], c, rel_tol=1e-6, abs_tol=1e-9)


def test_return_correlation_does_not_depend_on_blocks(spark, small_dir, monkeypatch):
    returns = market.bar_returns(spark, small_dir).persist()
    pairs = lambda: {(r.symbol_a, r.symbol_b, r.n): r.correlation for r in profile.return_correlation(returns, 5).collect()}
    whole = pairs()
    monkeypatch.setattr(profile, "BLOCK_SYMBOLS", 12)
    assert whole and pairs() == pytest.approx(whole, abs=1e-9)


def test_symbol_clusters_cover_every_traded_symbol(spark, tables):
    rows = market.symbol_clusters(spark, tables).collect()
    symbols = {r.symbol for r in rows}
    assert len(symbols) == len(rows)
    assert all(r.cluster is not None and 0 <= r.cluster < 5 for r in rows)


def test_bar_laws(spark, tables):
    for r in market.trade_summaries(spark, tables).collect():
        assert r.low_price <= r.open_price <= r.high_price
        assert r.low_price <= r.close_price <= r.high_price
        assert r.window_end > r.window_start


def test_daily_volume_equals_bar_volume(spark, tables):
    bars = defaultdict(lambda: 0)
    for r in market.trade_summaries(spark, tables).collect():
        bars[(r.symbol, r.window_start.date())] += r.total_volume
    for r in market.daily_trades(spark, tables).collect():
        assert bars[(r.symbol, r.event_date)] == r.total_volume
