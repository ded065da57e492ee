"""The company an article is about, judged from its text."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tickframe.operators import article_subjects as S
from tickframe.plans import market
from tickframe.schemas import ARTICLES


@pytest.fixture(scope="module")
def make_news(spark):
    """Articles from (id, symbol, related, headline); the texts are made up for the test."""
    at = datetime(2026, 3, 4)
    return lambda rows: spark.createDataFrame(
        [(i, s, h, None, "", "", at, "", json.dumps({"related": r}), at) for i, s, r, h in rows], ARTICLES)


def expected(rows, max_symbols):
    """Naive Bayes by its formula, learned anew for every article without the article itself."""
    out = {}
    for i, symbol, _, headline in rows:
        examples = [(s, set(h.lower().split())) for j, s, r, h in rows if j != i and r == s]
        words = set(headline.lower().split())
        if not examples or not any(map(str.isalpha, headline)):
            out[i] = (None, None)
            continue
        sizes, counts = Counter(s for s, _ in examples), defaultdict(Counter)
        for s, own in examples:
            for w in own:
                counts[w][s] += 1
        telling = [w for w in words if 0 < len(counts[w]) <= max_symbols]
        weight = {s: n * math.prod((counts[w][s] / n + S.UNSEEN) / S.UNSEEN for w in telling) for s, n in sizes.items()}
        best = max(weight, key=lambda s: (weight[s], sizes[s], s))
        out[i] = (best, weight[best] / sum(weight.values()))
    return out


def test_matches_naive_bayes_learned_without_the_article(make_news):
    rows = [(1, "AAA", "AAA", "Alpha rises"), (2, "AAA", "AAA", "ALPHA falls again"), (3, "BBB", "BBB", "Beta rises"), (4, "BBB", "BBB", "beta merges"),
            (5, "BBB", "BBB", "Beta falls today"), (6, "AAA", "AAA,BBB", "Beta  buys alpha stake today"), (7, "AAA", "AAA,BBB", "beta merges"), (8, "CCC", "CCC", "gamma rises"),
            (9, "AAA", "AAA,CCC", "nothing known"), (10, "AAA", "AAA,BBB", "12 %")]
    for max_symbols in (1, 2, 10):
        articles = S.with_words(make_news(rows)).cache()
        got = {r["article_id"]: r for r in S.judge_subjects(articles, S.learn_subjects(articles, max_symbols), max_symbols).collect()}
        for i, (symbol, score) in expected(rows, max_symbols).items():
            assert got[i]["text_symbol"] == symbol and (score is None and got[i]["score"] is None or math.isclose(got[i]["score"], score, rel_tol=1e-9))
            assert got[i]["misfiled"] == (None if symbol is None else symbol != got[i]["symbol"])


def test_one_example_teaches_nothing_about_itself(make_news):
    articles = S.with_words(make_news([(1, "AAA", "AAA", "Alpha rises")]))
    assert S.judge_subjects(articles, S.learn_subjects(articles)).first()["text_symbol"] is None
    assert S.judge_subjects(articles.limit(0), S.learn_subjects(articles.limit(0))).count() == 0


def test_most_examples_get_their_own_company(spark, sf_dir, tmp_path):
    judged = market.misfiled_articles(spark, sf_dir, root=str(tmp_path))
    assert judged.count() == spark.read.parquet(f"{sf_dir}/news_articles.parquet").count()
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality["examples"] > 400 and quality["share_right"] > 0.95
