"""Exact rounding of means.

A mean of whole numbers is a fraction ``total / n``. Rounding it through a
double can land on the wrong side of a half-way point once ``n`` is large,
so the mean is rounded with integer arithmetic on decimals instead: half
away from zero, like Spark's ``round``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def mean_half_up(total: Column, n: Column, digits: int) -> Column:
    """``round(total / n, digits)`` for a whole-number ``total``, exactly; NULL when n = 0."""
    scale = 10**digits
    t = total.cast(_WIDE)
    count = n.cast(_WIDE)
    numerator = F.abs(t) * F.lit(2 * scale).cast(_WIDE) + count
    denominator = count * F.lit(2).cast(_WIDE)
    quotient = (numerator - numerator % denominator) / denominator
    rounded = quotient.cast("double") / F.lit(float(scale))
    return F.when(n > 0, F.when(t < 0, -rounded).otherwise(rounded))


def mean_of_doubles_half_up(total: Column, n: Column, digits: int) -> Column:
    """Rounded mean of double values.

    Whole-number totals (0/1 flags) are rounded exactly; other totals fall
    back to Spark's decimal rounding of the double mean.
    """
    whole = total.try_cast(_WIDE)
    exact = F.when(total == F.floor(total), mean_half_up(whole, n, digits))
    return F.when(n > 0, F.coalesce(exact, F.round(total / n, digits)))


def half_up(c: Column, digits: int) -> Column:
    """Spark's half-up rounding of a double (for irrational values such as NDCG)."""
    return F.round(c, digits)
