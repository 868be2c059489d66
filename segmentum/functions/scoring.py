"""RFM bucket formulas and segment names.

Two scoring profiles exist:

* ``qcut``: rank quintiles (the script profile). With rank r in 1..N the bucket
  is ``max(1, floor(((r - 1) * q + N - 2) / (N - 1)))``, or 1 when N = 1.
* ``ntile``: SQL ``NTILE(q)``; with s = N div q and m = N mod q, the first m
  tiles hold s + 1 rows and the others s.

Both take an exact global rank, so ties must already be broken (by customer id).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names, lowest RFM total first.
SEGMENTS = ["Lost", "At Risk", "Potential", "Loyal", "Champion"]


def qcut_bucket(rank, n, q: int = 5) -> Column:
    r, n = _col(rank), _col(n)
    b = F.floor(((r - 1) * q + n - 2) / (n - 1)).cast("int")
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), b)).cast("int")


def qcut_starts(n: int, q: int = 5) -> list[int]:
    """The first rank of every bucket of :func:`qcut_bucket` but the lowest; none for a single row."""
    return [max(1, -((n - 2 - j * (n - 1)) // q) + 1) for j in range(2, q + 1)] if n > 1 else []


def ntile_bucket(rank, n, q: int = 5) -> Column:
    r, n = _col(rank), _col(n)
    s = F.floor(n / q)
    m = n - s * q
    big = m * (s + 1)
    return F.when(r <= big, F.floor((r - 1) / (s + 1)) + 1) \
            .otherwise(m + F.floor((r - big - 1) / s) + 1).cast("int")


def segment_qcut(total) -> Column:
    """Script thresholds: 3-5 Lost, 6-7 At Risk, 8-10 Potential, 11-12 Loyal, 13-15 Champion."""
    t = _col(total)
    return (F.when(t <= 5, "Lost").when(t <= 7, "At Risk").when(t <= 10, "Potential")
            .when(t <= 12, "Loyal").otherwise("Champion"))


def segment_ntile(total) -> Column:
    """SQL thresholds: 13+ Champion, 10+ Loyal, 7+ Potential, 5+ At Risk, else Lost."""
    t = _col(total)
    return (F.when(t >= 13, "Champion").when(t >= 10, "Loyal").when(t >= 7, "Potential")
            .when(t >= 5, "At Risk").otherwise("Lost"))


def segment_position(segment) -> Column:
    """Position of a segment name in Lost 0 .. Champion 4."""
    s = _col(segment)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(SEGMENTS))):
        expr = F.when(s == name, F.lit(i)).otherwise(expr)
    return expr


def channel_code(channel) -> Column:
    """App 0, Web 1, In-Store 2 (trimmed, any case); anything else or null 0."""
    c = F.lower(F.trim(_col(channel)))
    return F.when(c == "web", 1).when(c == "in-store", 2).otherwise(0).cast("int")


def _col(c):
    return F.col(c) if isinstance(c, str) else c
