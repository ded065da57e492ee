"""The tone of articles, learned from the moves that followed earlier ones."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tickframe.operators import article_tone as AT
from tickframe.plans import market
from tickframe.schemas import ARTICLES, TRADES

DAY = datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def tables(spark):
    """Articles from (id, symbol, day, hour, headline, price at publication, price after 30 minutes, days until stored); made up for the test."""
    def make(rows):
        news, trades = [], []
        for i, symbol, day, hour, headline, before, after, delay in rows:
            at = DAY + timedelta(days=day, hours=hour)
            news.append((i, symbol, headline, None, "", "", at, "", "{}", None if delay is None else at + timedelta(days=delay)))
            trades += [(symbol, Decimal(p), Decimal(1), at + timedelta(minutes=m), None, at) for p, m in ((before, 0), (after, 30)) if p]
        return spark.createDataFrame(news, ARTICLES), spark.createDataFrame(trades, TRADES)
    return make


def expected(rows, min_symbols, caution):
    """Tone by its formula, learned anew for every article."""
    words = {r[0]: set(re.findall(r"[^\W\d_]+", r[4].lower())) for r in rows}
    symbols = defaultdict(set)
    for r in rows:
        for w in words[r[0]]:
            symbols[w].add(r[1])
    out = {}
    for i, _, day, *_ in rows:
        known = [(words[r[0]], r[6] > r[5]) for r in rows if r[5] and r[6] != r[5]
                 and (DAY + timedelta(days=r[2], hours=max(r[3] + 1, r[3] + 24 * (r[7] or 0)))).date() < (DAY + timedelta(days=day)).date()]
        share = (sum(up for _, up in known) + 1) / (len(known) + 2)
        weights = []
        for w in words[i]:
            moves = [up for own, up in known if w in own]
            if moves and len(symbols[w]) >= min_symbols:
                weights.append(math.log((sum(moves) + caution * share) / (len(moves) - sum(moves) + caution * (1 - share)) / (share / (1 - share))))
        out[i] = (math.tanh(sum(weights) / 2) if weights else None, len(weights))
    return out


ROWS = [
    (1, "AAA", 0, 10, "Alpha beats hopes", 10, 12, 0), (2, "BBB", 0, 11, "Beta BEATS hopes, beats all", 10, 11, None), (3, "CCC", 0, 12, "gamma recall", 10, 8, 0),
    (4, "AAA", 0, 23, "alpha recall", 12, 9, 0), (5, "BBB", 1, 9, "beta beats", 10, 10, 0), (6, "CCC", 1, 10, "gamma recall widens", 10, 9, 3),
    (7, "AAA", 2, 10, "Recall beats hopes", 9, 10, 0), (8, "DDD", 2, 11, "beats", None, None, 0), (9, "DDD", 5, 11, "widens 12 %", 7, 8, 0),
    (10, "AAA", 6, 12, "beta recall widens", 7, 6, 0)]


@pytest.mark.parametrize("min_symbols,caution", [(1, 1.0), (2, 10.0)])
def test_matches_the_formula_learned_anew_for_every_article(tables, min_symbols, caution):
    got = {r["article_id"]: r for r in AT.news_sentiment(*tables(ROWS), 60, min_symbols, caution).collect()}
    want = expected(ROWS, min_symbols, caution)
    assert got.keys() == want.keys()
    for i, (tone, n) in want.items():
        assert got[i]["known_words"] == n and (got[i]["tone"] is None) == (tone is None)
        assert tone is None or math.isclose(got[i]["tone"], tone, abs_tol=1e-12)
    assert math.isclose(got[1]["price_return"], 0.2) and got[8]["price_return"] is None


def test_later_moves_change_no_earlier_tone(tables):
    tone = lambda some: {r["article_id"]: r["tone"] for r in AT.news_sentiment(*tables(some), 60, 1).collect()}
    early = tone([r for r in ROWS if r[2] < 5])
    assert early == {i: t for i, t in tone(ROWS).items() if i in early}


def test_returns_by_tone(spark):
    rows = [(-1.0, -0.1), (-0.7, 0.1), (0.0, 0.2), (1.0, 0.3), (0.99, -0.1), (None, 5.0), (0.5, None)]
    scored = spark.createDataFrame(rows, "tone double, price_return double")
    got = [tuple(round(x, 9) for x in r) for r in AT.tone_returns(scored).orderBy("tone_from").collect()]
    assert got == [(-1.0, -0.6, 2, 0.0, 0.5), (-0.2, 0.2, 1, 0.2, 1.0), (0.6, 1.0, 2, 0.1, 0.5)]
    assert AT.tone_returns(scored.limit(0)).count() == 0


def test_every_article_has_one_row(spark, sf_dir, data_root):
    for folder in (sf_dir, f"{data_root}/odd"):
        scored = market.news_sentiment(spark, folder)
        assert scored.count() == spark.read.parquet(f"{folder}/news_articles.parquet").count()
