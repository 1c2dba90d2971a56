"""Job parameters and their defaults.

Every job takes an explicit ``as_of`` date so that a run is reproducible: the
age of a claim and the lookback window never depend on the wall clock. The load
stamp ``run_ts`` defaults to midnight of the as-of date for the same reason;
pass the real run time when the stamp should record it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Defaults:
    # Aging bucket upper bounds in days; the last bucket is open-ended.
    bounds: tuple[int, int, int] = (30, 60, 90)
    # Days of denials the denial summary looks back from the as-of date.
    denial_lookback_days: int = 90
    # Claims must owe strictly more than this to enter the aging.
    ar_min_balance: Decimal = Decimal("0.01")
    # Tolerance of the bucket reconciliation check, in currency units.
    reconcile_tolerance: Decimal = Decimal("0.01")
    # Cash variance percentage beyond which a period is flagged.
    cash_threshold_pct: Decimal = Decimal("5")
    as_of: dt.date = dt.date(2025, 1, 1)


DEFAULTS = Defaults()
DEFAULT_AS_OF = DEFAULTS.as_of


def default_run_ts(as_of: dt.date | None = None) -> dt.datetime:
    """Midnight of the as-of date: the reproducible load stamp."""
    day = as_of or DEFAULT_AS_OF
    return dt.datetime(day.year, day.month, day.day)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
