"""Exact decimal ratios, percentages and money rounding.

Ratios are computed with exact decimal arithmetic and rounded half away from
zero, so a percentage such as 23/160 = 14.375 becomes 14.38 (a double would give
14.37) and no value is rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rcmspark.functions.util import col

# Working type of ratio inputs: integers or decimals with at most two places.
_WORK = "decimal(28,2)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative decimals, ``b`` > 0.

    Decimal division rounds its last digit half-up, so the floor of the
    quotient can be one too high when the true quotient sits just below an
    integer; one multiplication detects and corrects that case.
    """
    q0 = F.floor(a / b)
    return F.when(q0 * b > a, q0 - 1).otherwise(q0)


def _sql_ratio(num: str, den: str, factor: int, scale: int, out: str) -> Column:
    """The same computation as one SQL expression, parsed in a single call."""
    n = f"CAST(`{num}` AS {_WORK})"
    d = f"CAST(`{den}` AS {_WORK})"
    a = f"(abs({n}) * CAST({2 * factor * 10**scale} AS DECIMAL(12,0)) + abs({d}))"
    b = f"(abs({d}) * CAST(2 AS DECIMAL(1,0)))"
    q0 = f"floor({a} / {b})"
    units = f"(CASE WHEN {q0} * {b} > {a} THEN {q0} - 1 ELSE {q0} END)"
    signed = f"(CASE WHEN ({n} < 0) != ({d} < 0) THEN -{units} ELSE {units} END)"
    return F.expr(
        f"CASE WHEN {d} != 0 THEN CAST({signed} / CAST({10**scale} AS DECIMAL(12,0)) AS {out}) END"
    )


def half_up_ratio(num, den, *, factor: int = 1, scale: int = 2, out_type: str | None = None) -> Column:
    """``round(factor * num / den, scale)`` half away from zero; NULL when den is 0 or NULL.

    The rounded value in units of ``10^-scale`` is
    ``floor((2*|n|*factor*10^scale + |d|) / (2*|d|))`` with the sign restored.
    Column names are turned into one SQL expression; Column arguments are
    combined with the DataFrame API.
    """
    out = out_type or f"decimal(20,{scale})"
    if isinstance(num, str) and isinstance(den, str):
        return _sql_ratio(num, den, factor, scale, out)
    n = col(num).cast(_WORK)
    d = col(den).cast(_WORK)
    mult = F.lit(2 * factor * 10**scale).cast("decimal(12,0)")
    units = _floor_div(F.abs(n) * mult + F.abs(d), F.abs(d) * F.lit(2).cast("decimal(1,0)"))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed / F.lit(10**scale).cast("decimal(12,0)")
    return F.when(d != 0, value.cast(out))


def pct(num, den) -> Column:
    """Percentage ``100*num/den`` rounded half-up to 2 places as decimal(10,2)."""
    return half_up_ratio(num, den, factor=100, scale=2, out_type="decimal(10,2)")


def money(c, places: int = 2) -> Column:
    """Round to cents, half-up (``F.round`` rounds half-up on decimals)."""
    return F.round(col(c), places)
