"""Exact decimal arithmetic for prices, volumes and percentages.

Spark's decimal division rounds its result to a type-dependent scale before
any later cast rounds again, so ``sum(p*v)/sum(v)`` cast to four places can
be off by one in the last digit. These helpers instead work on integer units
(1e-4 for prices and volumes, 1e-8 for notionals), divide with an explicit
remainder and round half away from zero once. All of it stays in JVM-side
decimal expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def units(col: Column | str, scale: int = 4) -> Column:
    """A decimal with ``scale`` places as an integer count of 10^-scale units."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(10 ** scale)).cast(_INT)


def notional_units(price: Column | str, volume: Column | str) -> Column:
    """price × volume in 1e-8 units, exact."""
    return F.try_multiply(units(price), units(volume)).cast(_INT)


def summed_units(total: Column, scale: int = 4) -> Column:
    """A sum of decimals with ``scale`` places as exact integer units; converting the sum spares doing so for every row."""
    fraction = total % F.lit(1)
    whole = F.try_multiply((total - fraction).cast(_INT), F.lit(10 ** scale).cast(_INT)).cast(_INT)
    return (whole + (fraction * F.lit(10 ** scale)).cast(_INT)).cast(_INT)


def round_div_units(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero for integer-valued decimals; NULL when den is 0 or NULL."""
    num = num.cast(_INT)
    den = den.cast(_INT)
    rem = num % den
    whole = ((num - rem) / den).cast(_INT)
    away = F.when(F.abs(rem) * 2 >= F.abs(den), F.signum(num) * F.signum(den)).otherwise(F.lit(0))
    return F.when(den != 0, (whole + away.cast(_INT)).cast(_INT))


def from_units(col: Column, precision: int, scale: int = 4) -> Column:
    """Integer units back to a decimal(precision, scale); NULL when it does not fit."""
    return F.try_divide(col.cast(_INT), F.lit(10 ** scale).cast(_INT)).try_cast(T.DecimalType(precision, scale))


def vwap_from_sums(notional_u: Column, volume_u: Column, zero_as: str = "null") -> Column:
    """VWAP from summed notional (1e-8 units) and volume (1e-4 units), four places.

    ``zero_as`` decides the value when the volume sums to zero (or nothing was
    summed): ``"null"`` for bars, ``"zero"`` for reaction windows.
    """
    value = from_units(round_div_units(notional_u, volume_u), 12)
    if zero_as == "zero":
        return F.coalesce(value, F.lit(0).cast(T.DecimalType(12, 4)))
    return value


def mean_units(sum_u: Column, count: Column, precision: int = 12) -> Column:
    """Unweighted mean, four places, rounded half away from zero."""
    return from_units(round_div_units(sum_u, count), precision)


def pct_change_units(new_u: Column, old_u: Column) -> Column:
    """(new - old) / old × 100 to four places from two values in equal units."""
    num = F.try_multiply((new_u - old_u).cast(_INT), F.lit(10 ** 6).cast(_INT))
    return from_units(round_div_units(num, old_u), 18)


def range_pct(max_u: Column, min_u: Column) -> Column:
    """(max - min) / min × 100 to four places, 0 when min is not positive."""
    return F.when(min_u > 0, pct_change_units(max_u, min_u)).otherwise(F.lit(0).cast(T.DecimalType(18, 4)))


def _limbs(value: Column) -> Column:
    """A non-negative integer as five numbers of eight digits, lowest first."""
    digits = F.lpad(value.cast(_INT).cast("string"), 40, "0")
    return F.transform(F.sequence(F.lit(4), F.lit(0)), lambda i: F.substr(digits, i * 8 + 1, F.lit(8)).cast("decimal(8,0)"))


def compare_products(m: Column, a: Column, b: Column, n: Column, c: Column, d: Column) -> Column:
    """Sign of m·a·b − n·c·d, exact for non-negative a, b, c, d of up to 38 digits and m, n of up to 19.

    The products, too long for any decimal type, are taken place by place in
    base 10^8 and subtracted from the highest place down.
    """
    def place(x: Column, y: Column, k: Column) -> Column:
        pairs = F.sequence(F.greatest(k - 4, F.lit(0)), F.least(k, F.lit(4)))
        return F.aggregate(pairs, F.lit(0).cast(_INT), lambda total, i: (total + F.get(x, i) * F.get(y, k - i)).cast(_INT))

    # Beyond this size, lower places can't change the sign any more.
    settled = F.lit("1" + "0" * 29).cast(_INT)
    sides = F.struct(_limbs(a).alias("a"), _limbs(b).alias("b"), _limbs(c).alias("c"), _limbs(d).alias("d"))
    difference = lambda s, k: (m.cast(_INT) * place(s["a"], s["b"], k)).cast(_INT) - (n.cast(_INT) * place(s["c"], s["d"], k)).cast(_INT)
    down = lambda s: F.aggregate(F.sequence(F.lit(8), F.lit(0)), F.lit(0).cast(_INT), lambda high, k: (
        (F.greatest(F.least(high, settled), -settled) * 10 ** 8).cast(_INT) + difference(s, k)).cast(_INT))
    return F.signum(F.transform(F.array(sides), down)[0])


def vwap_change_pct(pre_n: Column, pre_v: Column, post_n: Column, post_v: Column) -> Column:
    """Change between two positive unrounded VWAPs in percent, four places, rounded half away from zero.

    Floating point gives the result unless it lies so near to a rounding
    boundary that its error matters; then a search among the few candidates
    decides by exact products. NULL when the result does not fit.
    """
    pre_n, pre_v, post_n, post_v = (F.abs(c) for c in (pre_n, pre_v, post_n, post_v))
    ratio = F.try_divide(post_n.cast("double") * pre_v.cast("double"), pre_n.cast("double") * post_v.cast("double"))
    sums = F.struct(pre_n.alias("pre_n"), pre_v.alias("pre_v"), post_n.alias("post_n"), post_v.alias("post_v"), ratio.alias("ratio"))

    def change(s: Column) -> Column:
        size = F.abs(s["ratio"] - 1) * 1e6  # in units of the fourth place
        error = 4e-9 * F.greatest(s["ratio"], F.lit(1.0))
        sign = F.when(s["ratio"] < 1, -1).otherwise(1).cast("long")

        def reaches(k: Column) -> Column:
            """Whether the exact size is at least k - 1/2."""
            return compare_products(F.lit(2_000_000), s["post_n"], s["pre_v"], 2_000_000 + sign * (2 * k - 1), s["pre_n"], s["post_v"]) * sign >= 0

        steps = F.sequence(F.ceil(F.log2(2 * error + 2)).cast("int"), F.lit(0))
        lowest = F.greatest(F.floor(size - error), F.lit(0).cast("long"))
        searched = F.aggregate(steps, lowest, lambda k, i: F.when(reaches(k + F.pow(F.lit(2), i).cast("long")), k + F.pow(F.lit(2), i).cast("long")).otherwise(k))
        unsure = F.abs(size - F.floor(size) - 0.5) < error
        return F.when(size < 1e18, sign * F.when(unsure, searched).otherwise(F.floor(size + 0.5)))

    return from_units(F.transform(F.array(sums), change)[0], 18)
