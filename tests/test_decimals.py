"""The exact rounding helpers against Python's Fraction arithmetic."""

import random
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.decimals import compare_products, round_div_units, vwap_change_pct

INT = T.DecimalType(38, 0)


def half_away(fr: Fraction) -> int:
    q, r = divmod(abs(fr.numerator), fr.denominator)
    if 2 * r >= fr.denominator:
        q += 1
    return q if fr >= 0 else -q


big = st.integers(min_value=-(10 ** 20), max_value=10 ** 20)
den = st.integers(min_value=-(10 ** 15), max_value=10 ** 15).filter(lambda d: d != 0)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(big, den), min_size=1, max_size=40))
def test_round_div_units_is_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [r[0] for r in df.select(round_div_units(F.col("n"), F.col("d"))).collect()]
    assert [int(g) for g in got] == [half_away(Fraction(n, d)) for n, d in pairs]


def test_round_div_units_null_on_zero(spark):
    df = spark.createDataFrame([(Decimal(5), Decimal(0))], "n decimal(38,0), d decimal(38,0)")
    assert df.select(round_div_units(F.col("n"), F.col("d"))).first()[0] is None


pos = st.integers(min_value=1, max_value=10 ** 14)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(pos, pos, pos, pos), min_size=1, max_size=20))
def test_vwap_change_is_exact(spark, rows):
    df = spark.createDataFrame([tuple(Decimal(x) for x in r) for r in rows],
                               "pn decimal(38,0), pv decimal(38,0), qn decimal(38,0), qv decimal(38,0)")
    got = [r[0] for r in df.select(vwap_change_pct(F.col("pn"), F.col("pv"), F.col("qn"), F.col("qv"))).collect()]
    for (pn, pv, qn, qv), g in zip(rows, got):
        exact = (Fraction(qn, qv) - Fraction(pn, pv)) / Fraction(pn, pv) * 100
        want = Decimal(half_away(exact * 10000)) / 10000
        if abs(want) < Decimal(10) ** 14:
            assert g == want


def test_vwap_change_is_exact_for_tiny_prices_and_huge_volumes(spark):
    """Prices of 0.0001 to 0.0009 with 10^12 to 2·10^13 shares on each side."""
    rng = random.Random(5)
    sums = []
    for _ in range(200):
        side = [(rng.randint(1, 9), rng.randint(10 ** 16, 2 * 10 ** 17)) for _ in range(4)]
        sums.append((side[0][0] * side[0][1] + side[1][0] * side[1][1], side[0][1] + side[1][1],
                     side[2][0] * side[2][1] + side[3][0] * side[3][1], side[2][1] + side[3][1]))
    df = spark.createDataFrame([(i, *map(Decimal, r)) for i, r in enumerate(sums)],
                               "i int, pn decimal(38,0), pv decimal(38,0), qn decimal(38,0), qv decimal(38,0)")
    got = {r[0]: r[1] for r in df.select("i", vwap_change_pct(F.col("pn"), F.col("pv"), F.col("qn"), F.col("qv"))).collect()}
    for i, (pn, pv, qn, qv) in enumerate(sums):
        assert got[i] == Decimal(half_away(Fraction(qn * pv - pn * qv, pn * qv) * 10 ** 6)) / 10000


def test_products_longer_than_any_decimal_type_compare_exactly(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(300):
        a, b = (rng.randint(0, 10 ** rng.randint(1, 38) - 1) for _ in range(2))
        m = rng.randint(1, 10 ** rng.randint(1, 19))
        # Equal products in another order, and neighbours of them.
        rows.append((m, a, b, m, b, max(0, a + rng.choice([-1, 0, 0, 1]))))
        rows.append((m, a, b, rng.randint(1, 10 ** 19), *(rng.randint(0, 10 ** 38 - 1) for _ in range(2))))
    df = spark.createDataFrame([(i, *map(Decimal, r)) for i, r in enumerate(rows)], "i int, " + ", ".join(f"{c} decimal(38,0)" for c in "mabncd"))
    got = dict(df.select("i", compare_products(*(F.col(c) for c in "mabncd"))).collect())
    sign = lambda x: (x > 0) - (x < 0)
    assert [got[i] for i in range(len(rows))] == [sign(m * a * b - n * c * d) for m, a, b, n, c, d in rows]


def test_vwap_change_is_exact_on_rounding_boundaries_of_huge_volumes(spark):
    """Changes of k + 1/2 units of the fourth place exactly, and one share more or less, with 10^12 to 10^13 shares."""
    rng = random.Random(7)
    sums = []
    for _ in range(200):
        volume, k = rng.randint(10 ** 16, 10 ** 17), rng.choice([-1, 1]) * rng.randint(0, 900_000)
        old, new = 2_000_000 * volume, (2_000_000 + 2 * k + 1) * volume
        sums.append((old, volume, new + rng.choice([-1, 0, 1]), volume))
    df = spark.createDataFrame([(i, *map(Decimal, r)) for i, r in enumerate(sums)],
                               "i int, pn decimal(38,0), pv decimal(38,0), qn decimal(38,0), qv decimal(38,0)")
    got = {r[0]: r[1] for r in df.select("i", vwap_change_pct(F.col("pn"), F.col("pv"), F.col("qn"), F.col("qv"))).collect()}
    for i, (pn, pv, qn, qv) in enumerate(sums):
        assert got[i] == Decimal(half_away(Fraction(qn * pv - pn * qv, pn * qv) * 10 ** 6)) / 10000
