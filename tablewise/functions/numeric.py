"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round half to even at a number of decimals, scaling first so that
    binary fractions round the same way everywhere."""
    if digits == 0:
        return F.bround(c, 0)
    scale = float(10**digits)
    return F.bround(c * F.lit(scale), 0) / F.lit(scale)
