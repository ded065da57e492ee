"""News analytics against brute-force computations over the same articles."""

import json
import math
import os
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import feed_model as M
from tickframe.plans import market


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def articles(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, M.rows(f"{d}/news_articles.parquet")


def words(h):
    return set(unicodedata.normalize("NFKC", h).lower().split())


def test_near_duplicates_match_all_pairs(spark, articles):
    d, news = articles
    by_symbol = defaultdict(list)
    for a in news:
        w = words(a["headline"])
        if w:
            by_symbol[a["symbol"]].append((a["article_id"], a["published_at"], w))
    must = {}
    for items in by_symbol.values():
        for (i, ti, wi), (j, tj, wj) in combinations(items, 2):
            if abs((ti - tj).total_seconds()) <= 24 * 3600:
                sim = len(wi & wj) / len(wi | wj)
                if sim >= 0.7:
                    must[(min(i, j), max(i, j))] = sim
    got = {(r.article_id_a, r.article_id_b): r.similarity for r in market.headline_near_duplicates(spark, d).collect()}
    for pair, sim in must.items():
        if sim >= 0.9:
            assert pair in got
    for pair, sim in got.items():
        assert pair in must and math.isclose(sim, must[pair])


def test_syndicated_stories(spark, articles):
    d, news = articles
    groups = defaultdict(list)
    for a in news:
        key = " ".join(unicodedata.normalize("NFKC", a["headline"]).lower().split())
        if key:
            groups[key].append(a)
    want = {(k, len(v), tuple(sorted({a["symbol"] for a in v}, key=lambda s: s.encode())),
             min(a["published_at"] for a in v), max(a["published_at"] for a in v))
            for k, v in groups.items() if len(v) >= 2}
    got = {(r.story_key, r.articles, tuple(r.symbols), r.first_published, r.last_published)
           for r in market.syndicated_stories(spark, d).collect()}
    assert got == want


def named(a):
    names = {a["symbol"]}
    try:
        rel = json.loads(a["raw_json"]).get("related")
    except (ValueError, TypeError, AttributeError):
        rel = None
    if isinstance(rel, str):
        names |= {x.strip() for x in rel.split(",") if x.strip()}
    return names


def test_components(spark, articles):
    d, news = articles
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a in news:
        ns = sorted(named(a))
        for n in ns:
            find(n)
        for n in ns[1:]:
            parent[find(n)] = find(ns[0])
    comp = defaultdict(list)
    for n in parent:
        comp[find(n)].append(n)
    want = set()
    for members in comp.values():
        label = min(members, key=lambda s: s.encode())
        want |= {(m, label, len(members)) for m in members}
    got = {tuple(r) for r in market.co_mention_components(spark, d).collect()}
    assert got == want


def test_pagerank_fixed_point(spark, articles):
    d, news = articles
    nodes = sorted({n for a in news for n in named(a)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a in news:
        for u, v in combinations(sorted(named(a)), 2):
            w[idx[u], idx[v]] += 1
            w[idx[v], idx[u]] += 1
    total = w.sum(axis=1)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        spread = np.where(total > 0, r / np.where(total > 0, total, 1), 0.0) @ w
        r = 0.15 / len(nodes) + 0.85 * (spread + r[total == 0].sum() / len(nodes))
    got = {row.symbol: row.rank for row in market.co_mention_rank(spark, d).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for n in nodes:
        assert math.isclose(got[n], r[idx[n]], rel_tol=1e-6)


def test_category_reactions(spark, articles):
    d, news = articles
    cats = {a["article_id"]: " ".join((a["category"] or "").lower().split()) for a in news}
    windows = market.news_trade_windows(spark, d).collect()
    groups = defaultdict(list)
    for w in windows:
        groups[cats[w.news_id]].append(w)
    got = {r.category: r for r in market.category_reactions(spark, d).collect()}
    assert set(got) == set(groups)
    for c, ws in groups.items():
        pc = [float(w.price_change_pct) for w in ws if w.price_change_pct is not None]
        vc = [float(w.volume_change_pct) for w in ws if w.volume_change_pct is not None]
        r = got[c]
        assert (r.articles, r.with_price_change) == (len(ws), len(pc))
        assert (r.mean_price_change_pct is None) == (not pc)
        if pc:
            assert math.isclose(r.mean_price_change_pct, sum(pc) / len(pc), rel_tol=1e-9, abs_tol=1e-12)
        if vc:
            assert math.isclose(r.mean_volume_change_pct, sum(vc) / len(vc), rel_tol=1e-9, abs_tol=1e-12)


def test_near_duplicate_candidates_are_judged_where_they_meet(spark, small_dir):
    plan = market.headline_near_duplicates(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert any("Join" in line and "array_union" in line for line in plan.splitlines())
