"""Trades listed around articles."""

from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tickframe.operators.reactions import event_trades

NOON = datetime(2024, 1, 2, 12)


@pytest.fixture
def no_broadcast(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    yield
    spark.conf.set(setting, before)


def test_pairs_of_one_trade_follow_each_other(spark, no_broadcast):
    news = spark.createDataFrame([(i, "AAA", NOON + timedelta(minutes=i)) for i in range(5)],
                                 "article_id long, symbol string, published_at timestamp")
    trades = spark.createDataFrame([("AAA", NOON + timedelta(minutes=10, seconds=i), 10 + i, 1) for i in range(40)],
                                   "symbol string, trade_timestamp timestamp, price int, volume int")
    rows = event_trades(news, trades).collect()
    assert len(set(rows)) == len(rows) == 200
    assert len(list(groupby(rows, lambda r: r.trade_timestamp))) == 40
