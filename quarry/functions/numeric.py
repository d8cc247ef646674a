"""Exact money arithmetic as Spark column expressions.

Amounts arrive as doubles with at most two decimals.  Summing doubles in a
distributed aggregate gives results that depend on the order of the partial
sums, and rounding a binary double "half away from zero" misreads values such
as 1.005.  These helpers turn amounts into whole cents (64-bit integers), sum
those exactly, and round ratios of integer sums with integer arithmetic, so a
result does not depend on partitioning and matches any other exact engine.
All of it stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_units(c, digits: int = 2) -> Column:
    """A decimal amount as an exact integer count of 10^-digits units (NULL stays NULL)."""
    return F.round(_col(c) * (10 ** digits)).cast("long")


def from_units(units, digits: int = 2) -> Column:
    """Integer units back to a double: one correctly rounded division."""
    return _col(units) / F.lit(float(10 ** digits))


def exact_sum(c, digits: int = 2) -> Column:
    """Sum of a two-decimal amount, exact, as a double (NULL when there is no value)."""
    return from_units(F.sum(to_units(c, digits)), digits)


def exact_mean(c, digits: int = 2) -> Column:
    """Unrounded mean of a two-decimal amount: exact sum / count in one division."""
    units = to_units(c, digits)
    return F.sum(units) / (F.count(units) * F.lit(float(10 ** digits)))


def floor_div(a, b) -> Column:
    """Exact floor of a / b for longs: a double estimate, corrected by one step."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    q = F.floor(a / b).cast("long")
    r = a - q * b
    q = F.when(r < 0, q - 1).when(r >= b, q + 1).otherwise(q)
    return F.when(b == 0, F.lit(None).cast("long")).otherwise(q)


def round_ratio(num, den, out_digits: int, num_digits: int = 0, den_digits: int = 0) -> Column:
    """num / den rounded to ``out_digits`` decimals, half away from zero, exactly.

    ``num`` and ``den`` are integer columns holding values scaled by
    10^num_digits and 10^den_digits (cents have 2).  The result is a double;
    it is NULL when either side is NULL or den is 0, and a rounded zero is +0.0.
    """
    scale = out_digits + den_digits - num_digits
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    if scale >= 0:
        n = n * F.lit(10 ** scale)
    else:
        d = d * F.lit(10 ** (-scale))
    an, ad = F.abs(n), F.abs(d)
    q = floor_div(an * 2 + ad, ad * 2)
    sign = F.signum(n) * F.signum(d)
    rounded = F.when(q == 0, F.lit(0.0)).otherwise(sign * q / F.lit(float(10 ** out_digits)))
    return F.when(ad == 0, F.lit(None).cast("double")).otherwise(rounded)


def round_half_away(c, digits: int) -> Column:
    """Round a double half away from zero, without a negative zero (Spark's ``round``)."""
    r = F.round(_col(c), digits)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)
