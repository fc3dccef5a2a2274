"""Exact rounding of decimal quotients and values.

Means of cents often land on a half cent, so they are computed as integer quotients
with an explicit tie rule instead of rounding an already rounded decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unit(scale: int) -> Column:
    return F.lit(Decimal(1).scaleb(-scale))


def quotient(num_units: Column, den: Column, mode: str = "half_even") -> Column:
    """Round num_units / den to an integer; both are whole numbers, den > 0.

    mode 'half_even' sends ties to the even neighbour, 'half_up' away from zero.
    Returns null when den is null or not positive.
    """
    num = num_units.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    r = F.pmod(num, d)                          # 0 <= r < d
    q = ((num - r) / d).cast("decimal(38,0)")   # floor quotient, exact
    twice = r * 2
    if mode == "half_even":
        up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    elif mode == "half_up":
        # Ties away from zero: for a negative quotient floor already moved away.
        up = (twice > d) | ((twice == d) & (num >= 0))
    else:
        raise ValueError(mode)
    return F.when(d > 0, F.when(up, q + 1).otherwise(q))


def ratio_round(num: Column, den: Column, scale: int = 2, mode: str = "half_even",
                precision: int = 38) -> Column:
    """num / den for two decimals or counts, rounded exactly to ``scale`` places.

    Both are scaled by 10^6 to whole numbers first, which is exact for the money and
    count columns of the warehouse (at most 6 places). Null on a zero or null divisor.
    """
    k = F.lit(Decimal(10) ** 6)
    n = (num.cast("decimal(38,6)") * k).cast("decimal(38,0)")
    d = (den.cast("decimal(38,6)") * k).cast("decimal(38,0)")
    units = n * F.lit(Decimal(10) ** scale)
    neg = (d < 0)
    n2 = F.when(neg, -units).otherwise(units)
    d2 = F.abs(d)
    q = quotient(n2, d2, mode)
    return F.when(d != 0, (q * _unit(scale)).cast(f"decimal({precision},{scale})"))


def mean_round(total: Column, count: Column, precision: int = 12) -> Column:
    """total / count rounded half to even at 2 places, also when ``total`` has more places
    than money. Null on a zero or null count."""
    cents, n = total.cast("decimal(38,16)") * 100, count.cast("decimal(20,0)")
    rest = F.pmod(cents, n)
    whole = ((cents - rest) / n).cast("decimal(38,0)")
    up = (rest * 2 > n) | ((rest * 2 == n) & (F.pmod(whole, F.lit(2)) == 1))
    return F.when(n > 0, (F.when(up, whole + 1).otherwise(whole) * _unit(2)).cast(f"decimal({precision},2)"))


def round_even(c: Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(c, scale)


def round_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero, as SQL ROUND does."""
    return F.round(c, scale)


def sql_quotient(num: str, den: str, mode: str = "half_even") -> str:
    """SQL text (DuckDB) of :func:`quotient`: num / den rounded to a whole number."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    r = f"((({n}) % ({d}) + ({d})) % ({d}))"
    q = f"((({n}) - {r}) // ({d}))"
    tie = f"{q} % 2 <> 0" if mode == "half_even" else f"{n} >= 0"
    return f"(CASE WHEN {d} > 0 THEN {q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {tie}) THEN 1 ELSE 0 END END)"


def sql_ratio(num: str, den: str, scale: int = 2, mode: str = "half_even", precision: int = 38) -> str:
    """SQL text (DuckDB) of :func:`ratio_round` for a positive divisor."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * {10 ** scale}"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    return f"CAST(CAST({sql_quotient(n, d, mode)} AS DECIMAL(38,0)) / {10 ** scale} AS DECIMAL({precision},{scale}))"
