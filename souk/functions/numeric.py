"""Rounding rules used by the reports, pricing and checkout.

Spark's round() rounds the decimal rendering of a double, which differs from
the rules the marketplace publishes. These helpers state the rules directly on
doubles so the same arithmetic can be written in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 0) -> Column:
    """Round half away from zero to `digits` decimals: sign(x) * floor(|x| * 10^d + 0.5) / 10^d."""
    scale = float(10**digits)
    x = x.cast("double")
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)).cast("double") / F.lit(scale)


def round_half_up(x: Column) -> Column:
    """Round to an integer, halves upward (JavaScript Math.round): floor(x + 0.5)."""
    return F.floor(x.cast("double") + F.lit(0.5)).cast("double")


def round_half_even(x: Column) -> Column:
    """Round to an integer, halves to even (numpy.round)."""
    return F.rint(x.cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (ANSI mode throws on /0)."""
    return F.when(den.cast("double") != 0, num.cast("double") / den.cast("double"))
