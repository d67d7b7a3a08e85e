"""Exact money arithmetic.

Money is carried as ``decimal(18,2)`` and till prices as ``decimal(18,4)`` from cleaning onward, so
sums are exact. Means, shares and percentages are rounded half up (half away from zero) from the
exact rational value: numerator and denominator are scaled to integers and divided with an integer
formula, so a quotient that lies just beside a tie is never rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
PRICE = "decimal(18,4)"
# Inputs to a ratio may carry up to this many decimals (prices have four).
_UNIT_SCALE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Cast to ``decimal(18,2)``, rounding half up to cents; null for NaN and for what doesn't fit."""
    return _col(c).try_cast(MONEY)


def to_price(c: Column | str) -> Column:
    """Cast to ``decimal(18,4)``; null for NaN and for what doesn't fit."""
    return _col(c).try_cast(PRICE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of money as ``decimal(18,2)``; null when every value is null."""
    return F.sum(_col(c)).cast(MONEY)


def _units(c: Column) -> Column:
    """The value times 10^4 as an integral decimal (exact for inputs with at most four decimals)."""
    return (c.cast("decimal(38,4)") * F.lit(10**_UNIT_SCALE)).cast("decimal(38,0)")


def round_ratio(num: Column | str, den: Column | str, scale: int, factor: int = 1) -> Column:
    """``round_half_up(factor * num / den, scale)`` computed exactly; null when ``den`` is 0 or null.

    With A = |factor * num| * 10^scale and B = |den| as integers, the rounded magnitude is
    floor((2A + B) / 2B), and the sign is that of num / den.
    """
    n = _units(_col(num))
    d = _units(_col(den))
    a = F.abs(n) * F.lit(factor * 10**scale)
    b = F.abs(d)
    top = a * 2 + b
    bottom = b * 2
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    step = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    return F.when(d != 0, (signed * step).cast(f"decimal(18,{scale})"))


def mean(c: Column | str, scale: int = 2) -> Column:
    """Plain mean of the non-null values, rounded half up to ``scale`` places; null if there are none."""
    col = _col(c)
    return round_ratio(F.sum(col), F.count(col), scale)


def pct(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` places; null when ``den`` is 0 or null."""
    return round_ratio(num, den, scale, factor=100)


def pct_change(current: Column | str, previous: Column | str, scale: int = 1) -> Column:
    """``100 * (current - previous) / previous`` rounded half up; null when previous is null or 0."""
    cur, prev = _col(current), _col(previous)
    return round_ratio(cur - prev, prev, scale, factor=100)


def round_money(c: Column | str) -> Column:
    """Round half up to cents, as ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast(MONEY)
