"""Hand-worked cases for bars, reaction windows and the daily view, with their boundaries."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import daily as D
from tickframe.operators import reactions as R
from tickframe.schemas import ARTICLES, TRADES

D4 = Decimal


def trades_df(spark, rows):
    data = [(s, D4(p).quantize(D4("0.0001")), D4(v).quantize(D4("0.0001")), ts, [], ts) for s, p, v, ts in rows]
    return spark.createDataFrame(data, TRADES)


def news_df(spark, rows):
    data = [(i, s, h, "", "", "", ts, "company", "{}", ts) for i, s, h, ts in rows]
    return spark.createDataFrame(data, ARTICLES)


def T(h, m, s=0, ms=0):
    return datetime(2024, 1, 2, h, m, s, ms * 1000)


# Made-up trades of one invented symbol around one article at 14:30, with rows on every window boundary.
GOLDEN = [
    ("AAA", "90", "5", T(14, 14, 59, 999)),
    ("AAA", "100", "10", T(14, 15)),
    ("AAA", "102", "30", T(14, 29, 59, 999)),
    ("AAA", "103", "20", T(14, 30)),
    ("AAA", "101", "10", T(14, 32)),
    ("AAA", "105", "10", T(14, 34, 59, 999)),
    ("AAA", "104", "40", T(14, 35)),
    ("AAA", "110", "20", T(15, 30)),
    ("AAA", "120", "1", T(15, 30, 0, 1)),
]


@pytest.fixture(scope="module")
def golden(spark):
    return trades_df(spark, GOLDEN), news_df(spark, [(1, "AAA", "Results", T(14, 30))])


def test_bars(golden):
    trades, _ = golden
    bars = {r.window_start: r for r in B.trade_summaries(trades, 5).collect()}
    assert sorted(bars) == [T(14, 10), T(14, 15), T(14, 25), T(14, 30), T(14, 35), T(15, 30)]
    b = bars[T(14, 30)]
    assert (b.open_price, b.high_price, b.low_price, b.close_price) == (D4(103), D4(105), D4(101), D4(105))
    assert (b.total_volume, b.trade_count, b.vwap) == (D4(40), 3, D4("103.0000"))
    b = bars[T(15, 30)]
    assert (b.open_price, b.high_price, b.low_price, b.close_price) == (D4(110), D4(120), D4(110), D4(120))
    assert (b.total_volume, b.trade_count, b.vwap) == (D4(21), 2, D4("110.4762"))


def test_reaction_windows(golden):
    trades, news = golden
    r = R.news_trade_windows(news, trades).collect()[0]
    assert (r.pre_trade_count, r.pre_total_volume, r.pre_vwap) == (2, D4(40), D4("101.5000"))
    assert (r.post_trade_count, r.post_total_volume, r.post_vwap) == (5, D4(100), D4("104.8000"))
    assert (r.price_change_pct, r.volume_change_pct) == (D4("3.2512"), D4("150.0000"))


def test_daily_row(golden):
    trades, news = golden
    r = D.company_events(trades, news).collect()[0]
    assert (r.news_count, r.trade_count, r.total_volume) == (1, 9, D4(146))
    assert (r.avg_price, r.price_range_pct, r.top_headlines) == (D4("103.8889"), D4("33.3333"), ["Results"])


def test_vwap_rounds_exactly(spark):
    # 5,001 at 1.0000 and 4,999 at 1.0001 average 1.000049990..., which rounds down.
    t = trades_df(spark, [("X", "1.0000", "5001", T(10, 0)), ("X", "1.0001", "4999", T(10, 1))])
    assert B.trade_summaries(t, 5).collect()[0].vwap == D4("1.0000")


def test_zero_volume_vwap_is_null_for_bars_and_zero_for_windows(spark):
    t = trades_df(spark, [("X", "10", "0", T(10, 0)), ("X", "11", "0", T(10, 1))])
    assert B.trade_summaries(t, 5).collect()[0].vwap is None
    r = R.news_trade_windows(news_df(spark, [(7, "X", "h", T(10, 0, 30))]), t).collect()[0]
    assert (r.pre_vwap, r.post_vwap, r.price_change_pct, r.volume_change_pct) == (D4(0), D4(0), None, None)


def test_ties_order_by_price(spark):
    t = trades_df(spark, [("X", "10", "1", T(10, 0)), ("X", "9", "1", T(10, 0))])
    b = B.trade_summaries(t, 5).collect()[0]
    assert (b.open_price, b.close_price) == (D4(9), D4(10))


def test_seven_minute_bars_restart_each_hour(spark):
    t = trades_df(spark, [("X", "10", "1", T(10, 58)), ("X", "11", "1", T(11, 1))])
    starts = sorted(r.window_start for r in B.trade_summaries(t, 7).collect())
    assert starts == [T(10, 56), T(11, 0)]


def test_article_without_trades_and_large_volume_change(spark):
    t = trades_df(spark, [("X", "10", "1", T(10, 0)), ("X", "10", "101", T(10, 20))])
    news = news_df(spark, [(1, "X", "a", T(10, 10)), (2, "Y", "b", T(10, 10))])
    rows = {r.news_id: r for r in R.news_trade_windows(news, t).collect()}
    assert rows[1].volume_change_pct == D4("10000.0000")
    assert (rows[2].pre_trade_count, rows[2].post_trade_count, rows[2].price_change_pct) == (0, 0, None)


def test_sub_second_publication_is_exact(spark):
    t = trades_df(spark, [("X", "10", "1", T(10, 0, 0, 400)), ("X", "12", "1", T(10, 0, 0, 600))])
    news = news_df(spark, [(1, "X", "a", T(10, 0, 0, 500))])
    r = R.news_trade_windows(news, t).collect()[0]
    assert (r.pre_trade_count, r.post_trade_count) == (1, 1)


def test_trades_only_day_and_zero_minimum(spark):
    t = trades_df(spark, [("X", "0", "1", T(10, 0)), ("X", "5", "1", T(11, 0))])
    r = D.company_events(t, news_df(spark, [])).collect()[0]
    assert (r.news_count, r.top_headlines, r.price_range_pct) == (0, None, D4(0))


def test_news_only_day_has_no_daily_row(spark):
    t = trades_df(spark, [("X", "1", "1", T(10, 0))])
    n = news_df(spark, [(1, "X", "a", datetime(2024, 1, 6, 12))])
    assert D.company_events(t, n).count() == 1
    assert D.news_only_days(t, n).select("event_date").first()[0].isoformat() == "2024-01-06"


def test_shuffling_input_changes_nothing(spark):
    t = trades_df(spark, GOLDEN)
    a = sorted(map(tuple, B.trade_summaries(t, 5).collect()))
    b = sorted(map(tuple, B.trade_summaries(t.orderBy(F.rand(3)).repartition(5), 5).collect()))
    assert a == b


def test_bucket_width_does_not_change_windows(spark, golden):
    from tickframe.functions.time import MICROS_PER_MINUTE, epoch_us

    trades, news = golden
    art = news.select(F.col("article_id").alias("news_id"), "symbol", epoch_us("published_at").alias("t_us"))
    hour = R.window_sums(art, trades, [(15, 60)], ["news_id"]).collect()
    minute = R.window_sums(art, trades, [(15, 60)], ["news_id"], bucket_us=MICROS_PER_MINUTE).collect()
    assert hour == minute
