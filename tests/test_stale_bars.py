"""Stored bars of any length and position against the trades of their interval."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tickframe.operators.quality import stale_bars
from tickframe.schemas import BARS, TRADES

START = datetime(2026, 3, 4, 15)


@pytest.mark.parametrize("lengths", [[300], [3600], [420, 300], [60, 7], [0.25, 90], [0.000003, 300]])
def test_bars_of_any_length_are_recomputed_exactly(spark, lengths):
    trades = [("AAA", Decimal(10 + i * 7 % 5), Decimal(1 + i % 3), START + timedelta(seconds=i * 13, microseconds=i % 4), None, START) for i in range(400)]
    bars, stale = [], {}
    for n, seconds in enumerate(lengths * 4):
        start = START + timedelta(seconds=300 * n if len(lengths) > 1 else seconds * n)
        end = start + timedelta(seconds=seconds)
        own = sorted((t[3], t[1], t[2]) for t in trades if start <= t[3] < end)
        prices, volume = [p for _, p, _ in own], sum(v for _, _, v in own)
        vwap = (sum(p * v for _, p, v in own) / volume).quantize(Decimal("0.0001")) if own else None
        wrong = n % 2  # every other bar is stored with one trade too many
        if wrong or not own:
            stale[start] = (len(own) + wrong, len(own), vwap, vwap)
        row = {"symbol": "AAA", "window_start": start, "window_end": end, "open_price": prices[0] if own else None, "close_price": prices[-1] if own else None,
               "high_price": max(prices, default=None), "low_price": min(prices, default=None), "total_volume": Decimal(volume), "trade_count": len(own) + wrong, "vwap": vwap}
        bars.append(tuple(row.get(name) for name in BARS.names))
    found = stale_bars(spark.createDataFrame(bars, BARS), spark.createDataFrame(trades, TRADES)).collect()
    assert {r["window_start"]: tuple(r)[2:] for r in found} == stale
