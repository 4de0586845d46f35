"""Exact money arithmetic.

Amounts arrive as integer cents.  Dollars are ``decimal(16,2)`` so that sums
stay exact; ratios are computed once from exact integers so that the double
result is the correctly rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions._cols import as_col

DOLLARS = "decimal(16,2)"


def cents_to_dollars(cents: Column | str) -> Column:
    """Integer cents to ``decimal(16,2)`` dollars; NULL stays NULL.

    Multiplying a scale-0 decimal by 0.01 is exact, unlike dividing a bigint,
    which would go through a double and can lose a cent on large values.
    """
    return (as_col(cents).cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(DOLLARS)


def margin_percent(profit: Column | str, revenue: Column | str) -> Column:
    """``profit / revenue * 100`` as a double when revenue > 0, else 0.

    Zero, negative and NULL revenue all give 0.  Both operands carry two
    decimals, so ``profit * 10000`` and ``revenue * 100`` are exact integers;
    one double division of those is the correctly rounded percentage.
    """
    p, r = as_col(profit), as_col(revenue)
    ratio = (p * F.lit(10000)).cast("double") / (r * F.lit(100)).cast("double")
    return F.when(r > 0, ratio).otherwise(F.lit(0.0))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double: exact sum over count.

    ``avg`` on a decimal rounds to a fixed scale and on integers sums doubles;
    summing exactly and dividing once keeps the mean correctly rounded.  The
    mean of no values is NULL.
    """
    col = as_col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
