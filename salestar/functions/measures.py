"""Exact aggregate measures on decimals.

Money and ratings are decimals; sums stay exact and a mean of money is rounded
half-up to six places (the input scale plus four) before a report converts it to
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half-up to six places; NULL when ``count`` is 0.

    ``total`` is an exact sum of a two-place decimal.  Spark divides a
    ``decimal(38,2)`` by a ``decimal(20,0)`` at exactly six fraction digits
    (its minimum scale after precision adjustment) with half-up rounding, so the
    result is one rounding of the true quotient, which also makes means that are
    recombined from partial sums exact.
    """
    divisor = F.when(count > 0, count).cast("decimal(20,0)")
    return F.try_divide(total.cast("decimal(38,2)"), divisor)


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from exact moment sums; 0.0 for fewer than two pairs or a constant side.

    The numerator and both variance terms are exact decimals; only the final
    square root and division are taken in double.
    """
    cov = n * sxy - sx * sy
    var_x = n * sxx - sx * sx
    var_y = n * syy - sy * sy
    denominator = F.sqrt(var_x.cast("double")) * F.sqrt(var_y.cast("double"))
    value = F.when((n >= 2) & (var_x > 0) & (var_y > 0), cov.cast("double") / denominator)
    return F.coalesce(value, F.lit(0.0))
