"""Embedding columns as whole numbers, for sums and products without rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))  # NaN is above infinity
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def fixed_point(vector: Column, scale: int, largest: int) -> Column:
    """Entries in units of 1/``scale``, rounded down, as longs between -``largest`` and ``largest``."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(largest))), F.lit(-float(largest)))))
