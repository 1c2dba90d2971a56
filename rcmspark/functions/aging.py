"""Receivable age and aging buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rcmspark.functions.util import col


def age_days(start, end=None, as_of: dt.date | Column | None = None) -> Column:
    """Days from ``start`` to ``end``, or to ``as_of`` when ``end`` is NULL or absent.

    Any end date stops the clock. The result is negative when the start lies
    after the end, and NULL when the start is NULL.
    """
    stop = as_of if isinstance(as_of, Column) else F.lit(as_of)
    if end is not None:
        stop = F.coalesce(col(end), stop)
    return F.datediff(stop, col(start))


def aging_labels(bounds: tuple[int, int, int]) -> list[str]:
    """Bucket labels derived from the bounds: ``0-b1``, ``b1+1-b2``, ``b2+1-b3``, ``b3+``."""
    b1, b2, b3 = bounds
    if not 0 <= b1 < b2 < b3:
        raise ValueError(f"bounds must rise from zero: {bounds}")
    return [f"0-{b1}", f"{b1 + 1}-{b2}", f"{b2 + 1}-{b3}", f"{b3}+"]


def aging_bucket(age, bounds: tuple[int, int, int]) -> tuple[Column, Column]:
    """(label, order 1-4) of an age in days over inclusive ranges.

    Ages 0..b1, b1+1..b2 and b2+1..b3 get buckets 1-3. Everything else,
    including negative and NULL ages, falls into the open last bucket.
    """
    a = col(age)
    b1, b2, b3 = bounds
    labels = aging_labels(bounds)
    order = (
        F.when(a.between(0, b1), F.lit(1))
        .when(a.between(b1 + 1, b2), F.lit(2))
        .when(a.between(b2 + 1, b3), F.lit(3))
        .otherwise(F.lit(4))
    )
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), order)
    return label, order
