"""Exact rounding, rates and confidence limits as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.spec import Z95


def exact_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` of two counts, rounded half up to ``places`` decimals.

    Computed in decimal so a quotient that sits exactly on a rounding boundary rounds the same way
    on every engine; NULL when either count is NULL or the denominator is 0.
    """
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    quotient = F.when(den != 0, F.round(num / den, places))
    return quotient.cast("double")


def round_double(value: Column, places: int = 8) -> Column:
    """Round a double half up, and never return negative zero."""
    rounded = F.round(value, places)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def wilson_limits(rate: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval of a proportion ``rate`` out of ``n``, limited to [0, 1].

    Both limits are NULL when the rate is NULL or ``n`` is NULL or 0.
    """
    nd = n.cast("double")
    z2 = z * z
    centre = rate + F.lit(z2) / (2 * nd)
    spread = F.lit(z) * F.sqrt(rate * (1 - rate) / nd + F.lit(z2) / (4 * nd * nd))
    scale = 1 + F.lit(z2) / nd
    ok = rate.isNotNull() & n.isNotNull() & (n != 0)
    lower = (centre - spread) / scale
    upper = (centre + spread) / scale
    lower = F.when(ok, F.when(lower < 0, 0.0).when(lower > 1, 1.0).otherwise(lower))
    upper = F.when(ok, F.when(upper < 0, 0.0).when(upper > 1, 1.0).otherwise(upper))
    return round_double(lower), round_double(upper)


def ratio_limits(ratio: Column, sd: Column, preventers: Column, z: float = Z95):
    """Approximate limits of a reliever-to-preventer ratio: ``ratio ± z·sd/√preventers``.

    The half-width treats the preventer count as the sample size; the lower limit is floored at 0.
    Both limits are NULL when the ratio or the spread is NULL.
    """
    half = F.lit(z) * sd / F.sqrt(preventers.cast("double"))
    ok = ratio.isNotNull() & sd.isNotNull()
    lower = F.when(ok, F.when(ratio - half < 0, 0.0).otherwise(ratio - half))
    upper = F.when(ok, ratio + half)
    return round_double(lower), round_double(upper)
