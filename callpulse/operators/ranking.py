"""Top-k answers and period filters.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a distributed partial
top-k (each partition keeps its best k rows) followed by one small merge; the rank
column is then numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under the total order ``order``, numbered from 1."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select(rank_col, *[c for c in df.columns])


def month_of(as_of: Column) -> tuple[Column, Column]:
    """The first day of the calendar month of ``as_of`` and of the month after it: a plain
    range, which reaches the scan where a function of the date would not."""
    first = F.trunc(as_of, "month")
    return first, F.add_months(first, 1)


def latest_month(df: DataFrame, date: str) -> tuple[Column, Column]:
    """The month of the greatest ``date`` of ``df``, as scalar subqueries."""
    first, following = month_of(F.max(date))
    return df.select(first).scalar(), df.select(following).scalar()


def in_last_days(date: Column, as_of: Column, days: int) -> Column:
    """True when ``date`` lies in the ``days`` days ending at ``as_of``."""
    return (date <= as_of) & (date > F.date_sub(as_of, days))
