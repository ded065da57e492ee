"""Frames and responses at the edges of what their parser takes; all payloads are made up for the test."""

from datetime import datetime, timedelta, timezone

import pytest

from tickframe.operators import news_ingest as N
from tickframe.operators import profile
from tickframe.operators import trade_ingest as TI

AT = datetime(2026, 3, 4, 15)


def _frame(*times):
    return '{"type":"trade","data":[' + ",".join(f'{{"s":"AAA","p":1.5,"v":2,"t":{t}}}' for t in times) + "]}"


def test_only_whole_json_objects_are_frames(spark):
    good = [_frame(1772636400000), "\n\t" + _frame(1772636400001) + " \r\n"]
    bad = [good[0] + " xyz", good[0] * 2, good[0] + "," + good[0], good[0] + "] xyz", "[" + good[0] + "]", "7", "", "{"]
    frames = spark.createDataFrame([(i, AT, p) for i, p in enumerate(good + bad)], "frame_seq long, received_at timestamp, payload string")
    assert {r["frame_seq"] for r in TI.valid_trades(frames).collect()} == {0, 1}
    assert {(r["frame_seq"], r["reason"]) for r in TI.trade_rejects(frames).collect()} == {(i, "bad_json") for i in range(2, 10)}


def test_times_beyond_a_timestamp_refuse_only_their_element(spark):
    frames = spark.createDataFrame([(1, AT, _frame(1772636400000, 99999999999999999, "1e30", 10**36))], "frame_seq long, received_at timestamp, payload string")
    assert TI.valid_trades(frames).count() == 1
    assert [r["reason"] for r in TI.trade_rejects(frames).collect()] == ["missing_timestamp"] * 3


def test_news_needs_a_whole_array_and_a_storable_time(spark):
    article = '{"id":%d,"headline":"h","datetime":%s}'
    payloads = ["[" + article % (1, "1772636400") + "]", "[" + article % (2, "1772636400") + "] junk",
                "[" + ",".join(article % (i, t) for i, t in ((3, "1e14"), (4, "1e27"))) + "]"]
    responses = spark.createDataFrame([(i, "AAA", AT, p) for i, p in enumerate(payloads)], "response_id long, symbol string, fetched_at timestamp, payload string")
    ranked = N.with_symbol_rank(N.explode_responses(responses), spark.createDataFrame([("AAA", 1)], "symbol string, symbol_rank int"))
    assert [r["article_id"] for r in N.normalize(ranked).collect()] == [1]
    assert sorted((r["article_id"], r["reason"]) for r in N.news_rejects(ranked).collect()) == [(3, "missing_datetime"), (4, "missing_datetime")]


def test_a_response_that_is_not_just_an_array_is_an_error(spark):
    payloads = ['[{"id":1}]', '[{"id":1}] junk', '[]', '{"error":"limit"}', "[", ' [{"id":2},{"id":2}]\n']
    responses = spark.createDataFrame([(i, "AAA", AT, p) for i, p in enumerate(payloads)], "response_id long, symbol string, fetched_at timestamp, payload string")
    poll = N.feed_duplicate_rate(responses).first()
    assert (poll.responses, poll.error_responses, poll.copies, poll.distinct_ids) == (6, 3, 3, 2)


def test_correlation_of_constant_and_tiny_returns(spark):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(s, start + timedelta(minutes=5 * i), f(i)) for i in range(40)
            for s, f in (("A", lambda i: 1e-11 * (i % 7)), ("B", lambda i: 3e-11 * (i % 7) + 1e-12), ("C", lambda i: 0.013))]
    found = profile.return_correlation(spark.createDataFrame(rows, "symbol string, window_start timestamp, bar_return double")).collect()
    assert [(r["symbol_a"], r["symbol_b"]) for r in found] == [("A", "B")]
    assert found[0]["correlation"] == pytest.approx(1)
