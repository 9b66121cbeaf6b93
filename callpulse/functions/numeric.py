"""Exact rounding of means and the sentiment trend.

A mean is rounded to two places exactly, with halves away from zero. With ``U`` the
sum in hundredths and ``n`` the number of values, the mean in hundredths is
``sign(U) * ((2*|U| + n) div (2*n))``. Sums stay exact decimals, so neither the
double rounding of ``avg`` on decimals nor binary floating point can move a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, precision: int) -> Column:
    """``round(total / count, 2)`` exactly, as ``decimal(precision, 2)``.

    ``total`` is an exact integer or decimal sum with at most two fraction digits;
    ``count`` the number of summed non-NULL values. NULL when ``count`` is 0 or NULL.
    """
    hundredths = (total.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = (F.abs(hundredths) * F.lit(2) + n).cast("decimal(38,0)")
    denominator = (n * F.lit(2)).cast("decimal(38,0)")
    # Integral division of decimals is exact; the quotient is a mean in hundredths.
    magnitude = F.call_function("div", numerator, denominator)
    signed = F.when(hundredths < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / F.lit(100)
    return F.when(count > 0, value.cast(f"decimal({precision},2)"))


def trend(latest_score: Column, mean: Column) -> Column:
    """TRENDING UP / TRENDING DOWN when the latest call scores above / below the
    customer's rounded mean, STABLE otherwise (also when either is NULL)."""
    return (
        F.when(latest_score > mean, F.lit("TRENDING UP"))
        .when(latest_score < mean, F.lit("TRENDING DOWN"))
        .otherwise(F.lit("STABLE"))
    )


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")
