"""News ingestion jobs against the plain-Python model of the feed rules."""

import json
import os
from collections import defaultdict

import pytest

import feed_model as M
from tickframe.plans import ingest

DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def feed(request, data_root):
    d = os.path.join(data_root, request.param)
    responses = M.rows(f"{d}/news_responses.parquet")
    rank = M.ranks(M.rows(f"{d}/watchlist.parquet"))
    return d, responses, M.explode(responses), rank


def test_explode(spark, feed):
    d, _, copies, _ = feed
    got = {(r.response_id, r.pos): r for r in ingest.news_explode(spark, d).collect()}
    assert set(got) == {(c["response_id"], c["pos"]) for c in copies}
    for c in copies:
        r = got[(c["response_id"], c["pos"])]
        assert (r.symbol, r.fetched_at, r.article_id, r.published_at) == (
            c["symbol"], c["fetched_at"], c["article_id"], c["published_at"])
        assert json.loads(r.article_json) == c["element"]


def test_fetch_range(spark, feed):
    d, _, copies, _ = feed
    want = {(c["response_id"], c["pos"]) for c in copies if c["published_at"] is not None
            and 0 <= (c["fetched_at"].date() - c["published_at"].date()).days <= 2}
    got = {(r.response_id, r.pos) for r in ingest.news_fetch_range(spark, d).collect()}
    assert got == want


def test_dedup(spark, feed):
    d, _, copies, rank = feed
    want = {(k[0], k[1], c["response_id"], c["pos"], c["symbol"]) for k, c in M.kept(copies, rank).items()}
    got = {tuple(r) for r in ingest.news_dedup(spark, d).collect()}
    assert got == want


def test_rejects(spark, feed):
    d, _, copies, rank = feed
    want = {(c["response_id"], c["pos"], None, "missing_id") for c in copies if c["article_id"] is None}
    for c in M.kept(copies, rank).values():
        r = M.news_reason(c["element"])
        if r:
            want.add((c["response_id"], c["pos"], c["article_id"], r))
    got = {tuple(r) for r in ingest.news_rejects(spark, d).collect()}
    assert got == want


def test_normalize(spark, feed):
    d, _, copies, rank = feed
    want = {(n["fetched_at"], n["article_id"], n["symbol"], n["headline"], n["summary"], n["source"], n["url"],
             n["published_at"], n["category"]) for n in M.normalized_news(copies, rank)}
    rows = ingest.news_normalize(spark, d).collect()
    got = {(r.fetched_at, r.article_id, r.symbol, r.headline, r.summary, r.source, r.url, r.published_at, r.category)
           for r in rows}
    assert got == want


def test_append_new_news(spark, feed):
    d, _, copies, rank = feed
    stored = {r["article_id"] for r in M.rows(f"{d}/news_articles.parquet")}
    want = {(k, n["symbol"], n["headline"], n["summary"], n["published_at"], n["category"])
            for k, n in M.first_valid(copies, rank).items() if k not in stored}
    got = {(r.article_id, r.symbol, r.headline, r.summary, r.published_at, r.category)
           for r in ingest.append_new_news(spark, d).collect()}
    assert got == want
    after = ingest.news_ingest_batch(spark, d).select("article_id").collect()
    assert len(after) == len({r.article_id for r in after}) == len(stored) + len(want)


def test_feed_duplicate_rate(spark, feed):
    d, responses, copies, _ = feed
    per = defaultdict(lambda: {"responses": 0, "errors": 0, "copies": 0, "ids": set()})
    for r in responses:
        p = per[r["fetched_at"]]
        p["responses"] += 1
        try:
            ok = isinstance(json.loads(r["payload"]), list)
        except ValueError:
            ok = False
        p["errors"] += 0 if ok else 1
    first = {}
    for c in copies:
        per[c["fetched_at"]]["copies"] += 1
        if c["article_id"] is not None:
            per[c["fetched_at"]]["ids"].add(c["article_id"])
            first[c["article_id"]] = min(first.get(c["article_id"], c["fetched_at"]), c["fetched_at"])
    new = M.group_count(first.values(), lambda x: x)
    want = {(f, p["responses"], p["errors"], p["copies"], len(p["ids"]), new.get(f, 0)) for f, p in per.items()}
    got = {tuple(r) for r in ingest.feed_duplicate_rate(spark, d).collect()}
    assert got == want


def test_ingest_counts_add_up(spark, feed):
    d, _, copies, rank = feed
    stored = {r["article_id"] for r in M.rows(f"{d}/news_articles.parquet")}
    kept = M.kept(copies, rank)
    per = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for c in copies:
        per[c["fetched_at"]][0] += 1
        if c["article_id"] is None:
            per[c["fetched_at"]][1] += 1
    kept_ids = {(c["response_id"], c["pos"]) for c in kept.values()}
    for c in copies:
        if c["article_id"] is not None and (c["response_id"], c["pos"]) not in kept_ids:
            per[c["fetched_at"]][2] += 1
    inserted_at = {}
    for (f, aid), c in sorted(kept.items(), key=lambda kv: kv[0][0]):
        if M.news_reason(c["element"]):
            per[f][3] += 1
        elif aid not in stored and aid not in inserted_at:
            inserted_at[aid] = f
            per[f][4] += 1
        else:
            per[f][5] += 1
    want = {(f,) + tuple(v) for f, v in per.items()}
    got = {tuple(r) for r in ingest.news_ingest_counts(spark, d).collect()}
    assert got == want


def test_article_revisions(spark, feed):
    d, _, copies, rank = feed
    by_id = defaultdict(list)
    for n in M.normalized_news(copies, rank):
        by_id[n["article_id"]].append(((n["fetched_at"],) + M.order_in_poll(n, rank), n))
    want = set()
    for aid, items in by_id.items():
        items.sort(key=lambda x: x[0])
        versions = {}
        for o, n in items:
            versions.setdefault((n["headline"], n["summary"]), n["fetched_at"])
        if len(versions) >= 2:
            last = items[-1][1]
            want.add((aid, len(versions), items[0][1]["headline"], last["headline"], items[0][1]["fetched_at"],
                      versions[(last["headline"], last["summary"])]))
    got = {tuple(r) for r in ingest.article_revisions(spark, d).collect()}
    assert got == want


def test_archive_replaces_same_day_copies(spark, feed):
    d, _, copies, rank = feed
    latest = {}
    for n in M.normalized_news(copies, rank):
        k = (n["fetched_at"].date(), n["symbol"], n["article_id"])
        o = (n["fetched_at"],) + M.order_in_poll(n, rank)
        if k not in latest or o > latest[k][0]:
            latest[k] = (o, n)
    rows = ingest.news_archive(spark, d).collect()
    assert {(r.fetch_date, r.symbol, r.article_id) for r in rows} == set(latest)
    for r in rows:
        n = latest[(r.fetch_date, r.symbol, r.article_id)][1]
        assert r.fetched_at == n["fetched_at"]
        assert json.loads(r.article_json) == dict(n["element"], _symbol=n["symbol"])
