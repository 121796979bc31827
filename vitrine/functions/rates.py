"""Exact percentage expressions used by the quality reports and analytics.

Percentages are computed from integer counts with integer arithmetic so that a
ratio lying exactly on a rounding edge (23 of 160 is 14.375) rounds half away
from zero, as decimal arithmetic does, instead of drifting in binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_quotient(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for non-negative longs, exactly.

    The remainder is taken off first, so the decimal division is exact.
    """
    whole = (numerator - numerator % denominator).cast("decimal(38,0)")
    return (whole / denominator.cast("decimal(38,0)")).cast("long")


def money_ratio_half_up(amount: Column, count: Column) -> Column:
    """amount / count for a 2-decimal amount, rounded half away from zero to cents.

    Computed in integer cents, so the result is exact at any size; NULL when
    the amount is NULL or the count is 0. Returns decimal(38,2).
    """
    cents = (amount * 100).cast("long")
    n = count.cast("long")
    magnitude = _exact_quotient(F.abs(cents) * 2 + n, n * 2)
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / 100).cast("decimal(38,2)"))


def percent_half_up(passed: Column, total: Column) -> Column:
    """100 x passed / total rounded half away from zero to 2 decimals, as double.

    Both arguments are non-negative counts. The result is NULL when total is 0,
    so an empty input reports NULL rather than failing with a division by zero.
    """
    p = passed.cast("long")
    n = total.cast("long")
    hundredths = _exact_quotient(p * 20000 + n, n * 2)
    return F.when(n > 0, hundredths / F.lit(100.0))


def pass_rate(predicate: Column) -> Column:
    """Aggregate: share of rows for which ``predicate`` is true, in percent.

    A NULL predicate counts as a failure; an empty group gives NULL.
    """
    return percent_half_up(F.count_if(predicate), F.count(F.lit(1)))


def percent_unrounded(passed: Column, total: Column) -> Column:
    """100 x passed / total as an unrounded double; NULL when total is 0."""
    return F.when(total > 0, passed.cast("double") * 100.0 / total.cast("double"))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals the way binary array libraries do.

    The value is scaled by 100 in double arithmetic, rounded to the nearest
    integer with ties to even, and scaled back. NULL stays NULL.
    """
    return F.rint(x * 100.0) / 100.0
