"""Edge cases of both feeds on small made-up frames and responses."""

import json
from datetime import datetime
from decimal import Decimal

from tickframe.operators import news_ingest as N
from tickframe.operators import trade_ingest as TI
from tickframe.schemas import ARTICLES, NEWS_RESPONSES, TRADE_FRAMES, WATCHLIST

T0 = datetime(2024, 1, 2, 14, 30)
MS = 1704205800000  # 2024-01-02 14:30:00 UTC in epoch milliseconds


def frames_df(spark, payloads):
    # Made-up stream frames for the test; arrival order is the list order.
    rows = [(i + 1, T0.replace(second=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TRADE_FRAMES)


def trade(**kw):
    return json.dumps({"type": "trade", "data": [kw]})


def test_pings_and_frames_without_data_give_no_rows(spark):
    f = frames_df(spark, ['{"type":"ping"}', '{"type":"trade"}', '{"type":"trade","data":[]}'])
    assert TI.trade_elements(f).count() == 0
    assert TI.trade_rejects(f).count() == 0


def test_required_fields_and_numbers(spark):
    f = frames_df(spark, [
        trade(s="", p=1, v=1, t=MS), trade(s="A", p=None, v=1, t=MS), trade(s="A", p=1, v=1, t=0),
        trade(s="A", p=0, v=0, t=MS), trade(s="A", p="1.5", v=2, t=MS), trade(s="A", p="abc", v=1, t=MS),
        trade(s="ABCDEFGHIJK", p=1, v=1, t=MS), trade(s="A", p=1234567890, v=1, t=MS),
        '{"data":[{"s":"A","p":1,',
    ])
    reasons = {(r.frame_seq, r.pos): r.reason for r in TI.trade_rejects(f).collect()}
    assert reasons == {
        (1, 0): "missing_symbol", (2, 0): "missing_price", (3, 0): "missing_timestamp", (6, 0): "bad_price",
        (7, 0): "symbol_too_long", (8, 0): "price_out_of_range", (9, -1): "bad_json",
    }
    kept = {r.price for r in TI.valid_trades(f).collect()}
    assert kept == {Decimal("0.0000"), Decimal("1.5000")}


def test_first_arrival_wins_and_key_is_rounded(spark):
    f = frames_df(spark, [
        trade(s="A", p=1.00001, v=5, t=MS, c=["1"]),
        trade(s="A", p=1.00002, v=5, t=MS, c=["12"]),
        trade(s="A", p=2, v=5, t=MS + 1),
    ])
    rows = {r.price: list(r.conditions) for r in TI.dedup_trades(TI.valid_trades(f)).collect()}
    assert rows == {Decimal("1.0000"): ["1"], Decimal("2.0000"): []}
    conflicts = TI.conflicting_trade_copies(TI.valid_trades(f)).collect()
    assert [(c.copies, c.variants, list(c.stored_conditions)) for c in conflicts] == [(2, 2, ["1"])]


def responses_df(spark, polls):
    # Made-up feed responses for the test: (symbol, fetched_at, articles) per response.
    rows = [(i + 1, sym, at, json.dumps(arts) if not isinstance(arts, str) else arts)
            for i, (sym, at, arts) in enumerate(polls)]
    return spark.createDataFrame(rows, NEWS_RESPONSES)


def watchlist_df(spark, symbols):
    return spark.createDataFrame([(s, i + 1, "X", T0) for i, s in enumerate(symbols)], WATCHLIST)


def art(i, h="Results", dt=1704205800, **kw):
    a = {"id": i, "datetime": dt, "headline": h}
    a.update(kw)
    return a


def test_invalid_first_copy_hides_later_one_and_owner_is_first_symbol(spark):
    resp = responses_df(spark, [
        ("BBB", T0, [art(1), art(2, h="")]),
        ("AAA", T0, [art(1), art(2)]),
    ])
    ranked = N.with_symbol_rank(N.explode_responses(resp), watchlist_df(spark, ["AAA", "BBB"]))
    stored = spark.createDataFrame([], ARTICLES)
    new = {r.article_id: r.symbol for r in N.new_articles(N.normalize(ranked), stored).collect()}
    # Both articles belong to AAA, first in configured order; BBB's invalid copy of 2 is an in-poll duplicate.
    assert new == {1: "AAA", 2: "AAA"}
    # When the first copy in configured order is the invalid one, it hides the valid later copy.
    resp2 = responses_df(spark, [("AAA", T0, [art(2, h="")]), ("BBB", T0, [art(2)])])
    ranked2 = N.with_symbol_rank(N.explode_responses(resp2), watchlist_df(spark, ["AAA", "BBB"]))
    assert N.new_articles(N.normalize(ranked2), stored).count() == 0
    assert [r.reason for r in N.news_rejects(ranked2).collect()] == ["missing_headline"]


def test_absent_and_null_fields(spark):
    resp = responses_df(spark, [("AAA", T0, [art(1, summary=None), art(2)]), ("AAA", T0.replace(minute=31), {"error": "x"})])
    ranked = N.with_symbol_rank(N.explode_responses(resp), watchlist_df(spark, ["AAA"]))
    rows = {r.article_id: r for r in N.normalize(ranked).collect()}
    assert rows[1].summary is None and rows[1].source == ""
    assert rows[2].summary == "" and rows[2].url == ""
    rates = {r.fetched_at: r for r in N.feed_duplicate_rate(resp).collect()}
    assert rates[T0.replace(minute=31)].error_responses == 1
