"""Exact rounding of quotients.

Report means and shares are rounded from the exact quotient of an exact sum and
a count, never from a float or a pre-rounded decimal. With integer numerator A
and positive denominator B, half away from zero is
``sign(A) * floor((2|A| + B) / 2B)``; half to even compares twice the remainder
with B.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num, den, places: int, num_scale: int = 0, half_even: bool = False,
                precision: int = 20) -> Column:
    """``round(num / den, places)`` as ``decimal(precision, places)``, computed exactly.

    ``num`` is an exact value with ``num_scale`` decimal places (a decimal or an
    integral column); ``den`` is a count. Null when ``num`` is null or ``den`` is 0.
    The arithmetic runs on ``decimal(38,0)`` integers, so sums far beyond 64 bits
    stay exact.
    """
    num, den = _col(num), _col(den)
    whole = "decimal(38,0)"
    a = (num * F.lit(10 ** num_scale)).cast(whole) if num_scale else num.cast(whole)
    d = den.cast(whole)
    if places >= num_scale:
        top, bottom = (a * F.lit(10 ** (places - num_scale))).cast(whole), d
    else:
        top, bottom = a, (d * F.lit(10 ** (num_scale - places))).cast(whole)
    mag = F.abs(top)
    if half_even:
        q = _floor_div(mag, bottom)
        r2 = (2 * F.pmod(mag, bottom)).cast(whole)
        r = q + F.when(r2 > bottom, 1).when((r2 == bottom) & (F.pmod(q, 2) == 1), 1).otherwise(0)
    else:
        r = _floor_div((2 * mag + bottom).cast(whole), (2 * bottom).cast(whole))
    signed = F.when(top < 0, -r).otherwise(r).cast(whole)
    unit = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(1)
    value = (signed * unit).cast(f"decimal({precision},{places})")
    return F.when(den > 0, value)


def _floor_div(x: Column, y: Column) -> Column:
    """Exact ``x div y`` for non-negative integers held as ``decimal(38,0)``."""
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def ratio(num, den) -> Column:
    """Division that gives null instead of failing when the denominator is 0."""
    return F.try_divide(_col(num), _col(den))


def _col(c):
    return F.col(c) if isinstance(c, str) else c
