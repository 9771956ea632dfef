"""Exact money arithmetic.

Costs are carried as whole cents in 64-bit integers while rounding, so no
intermediate decimal scale or double can move a half-cent tie.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact at any magnitude."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def div_round_half_away(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    ``denominator`` must be positive.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    magnitude = _int_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def cents(amount: Column) -> Column:
    """A decimal amount with 2 places as whole cents (long)."""
    return (amount * 100).cast("long")


def price_call(duration, cost_per_minute) -> Column:
    """``duration (s) * price per minute / 60`` rounded half away from zero to cents.

    NULL when either input is NULL; zero and negative durations are priced as
    given.
    """
    d = F.col(duration) if isinstance(duration, str) else duration
    r = F.col(cost_per_minute) if isinstance(cost_per_minute, str) else cost_per_minute
    rounded = div_round_half_away(d.cast("long") * cents(r), F.lit(60))
    return (rounded.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def exact_mean(total_cents: Column, n: Column, out_type: str = "decimal(28,2)") -> Column:
    """Mean of values given as a cent sum and a count, half away from zero.

    NULL when the count is zero.
    """
    rounded = div_round_half_away(total_cents, F.when(n > 0, n))
    return (rounded.cast("decimal(38,0)") / 100).cast(out_type)
