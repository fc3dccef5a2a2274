"""Exact band tests on sums, so values lying exactly on a band edge stay on it.

With n values, S = sum x and Q = sum x^2 (exact decimals), a value x lies more than k
deviations from the mean when d = n*x - S satisfies d^2 > k^2 * V, where V = n*Q - S^2
for the population deviation and V * n / (n - 1) for the sample deviation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread(n: Column, s: Column, q: Column) -> Column:
    """n*Q - S^2 (never negative for exact inputs)."""
    return n.cast("decimal(38,0)") * q - s * s


def beyond(x: Column, n: Column, s: Column, q: Column, k: float, sample: bool = False,
           side: str = "both") -> Column:
    """True when x is more than k deviations from the mean (strict), compared exactly.

    ``side`` is 'above', 'below' or 'both' (absolute distance). A zero spread never
    flags; for the sample deviation a single value has no spread.
    """
    d = n.cast("decimal(38,0)") * x - s
    v = spread(n, s, q)
    k2 = F.lit(k * k).cast("decimal(10,4)")
    if sample:
        lhs = d * d * (n - 1).cast("decimal(38,0)")
        rhs = k2 * v * n.cast("decimal(38,0)")
        ok = n > 1
    else:
        lhs = d * d
        rhs = k2 * v
        ok = F.lit(True)
    far = ok & (v > 0) & (lhs > rhs)
    if side == "above":
        return far & (d > 0)
    if side == "below":
        return far & (d < 0)
    return far
