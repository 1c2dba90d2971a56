"""Table-level measures: periods, keys, stamps, percentages, money rounding, totals.

Each helper adds columns with one ``select`` and keeps every other column.
Window helpers are meant for aggregated rows (a few per group): a window sorts
or gathers all rows of its partition in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.config import default_run_ts
from rcmspark.functions.dates import month_start, week_start
from rcmspark.functions.keys import surrogate_key
from rcmspark.functions.numeric import money, pct

SUM_TYPE = "decimal(24,2)"


def with_periods(df: DataFrame, date_col: str, month: str = "month_start", week: str = "week_start") -> DataFrame:
    """Add the month start and the Monday week start of ``date_col``."""
    return df.select("*", month_start(date_col).alias(month), week_start(date_col).alias(week))


def with_days_to_resolve(df: DataFrame, start: str = "denial_date", end: str = "resolved_date",
                         name: str = "days_to_resolve") -> DataFrame:
    """Days from ``start`` to ``end``; NULL while unresolved; may be negative."""
    return df.select("*", F.datediff(F.col(end), F.col(start)).alias(name))


def with_surrogate_key(df: DataFrame, name: str, cols: Iterable[str]) -> DataFrame:
    """Add an MD5 surrogate key of ``cols`` (NULL parts written as a token)."""
    return df.select(surrogate_key(*cols).alias(name), "*")


def with_run_timestamp(df: DataFrame, name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add the load or refresh stamp."""
    return df.select("*", F.lit(run_ts or default_run_ts()).cast("timestamp").alias(name))


def with_percentage(df: DataFrame, name: str, num: str, den: str) -> DataFrame:
    """Add ``100*num/den`` rounded half-up to 2 places, NULL on a zero denominator."""
    return df.select("*", pct(num, den).alias(name))


def round_money(df: DataFrame, cols: Iterable[str], out_type: str = SUM_TYPE) -> DataFrame:
    """Round money columns to cents, half-up."""
    cols = set(cols)
    return df.select(*[money(c).cast(out_type).alias(c) if c in cols else F.col(c) for c in df.columns])


def with_group_total(df: DataFrame, name: str, value: str, keys: Iterable[str]) -> DataFrame:
    """Add the sum of ``value`` over rows sharing ``keys``."""
    return df.select("*", F.sum(value).over(Window.partitionBy(*keys)).cast(SUM_TYPE).alias(name))


def with_grand_total(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add the sum of ``value`` over all rows (one partition: aggregated rows only)."""
    return df.select("*", F.sum(value).over(Window.partitionBy()).cast(SUM_TYPE).alias(name))


def with_shares(df: DataFrame, value: str, totals: dict[str, str]) -> DataFrame:
    """Add, per output name, the percentage of ``value`` in the named total column."""
    return df.select("*", *[pct(value, total).alias(name) for name, total in totals.items()])


def with_running_total(df: DataFrame, name: str, value: str, keys: Iterable[str], order: list[Column]) -> DataFrame:
    """Add the running sum of ``value`` per ``keys`` in ``order`` (a ROWS frame, ties in order)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", F.sum(value).over(w).cast(SUM_TYPE).alias(name))
