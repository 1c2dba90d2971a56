"""Denial jobs: the denial summary mart, rates, trends, outcomes and worklists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.operators import denials as ops
from rcmspark.plans import inputs
from rcmspark.sources.sinks import write_table


def build_denial_summary_mart(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                              lookback_days: int = DEFAULTS.denial_lookback_days,
                              run_ts: dt.datetime | None = None) -> DataFrame:
    """The denial summary mart as a lazy plan, not written.

    Only the claims named by denials in the lookback are staged, since only
    their payer is needed.
    """
    ts = run_ts or default_run_ts(as_of)
    denials = inputs.denials(spark, data_dir, ts)
    recent = ops.within_lookback(denials, "denial_date", as_of, lookback_days)
    claims = inputs.claims_for(spark, data_dir, recent, ts)
    return ops.denial_summary(denials, claims, as_of=as_of, lookback_days=lookback_days, run_ts=ts)


def denial_summary_mart(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                        lookback_days: int = DEFAULTS.denial_lookback_days,
                        run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the denial summary mart table in full and return it as written."""
    mart = build_denial_summary_mart(spark, data_dir, as_of=as_of, lookback_days=lookback_days, run_ts=run_ts)
    return write_table(mart, "denial_summary_mart", root=root, scope=data_dir)


def denial_summary_lookback_30(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Denial summary over a 30-day lookback, reduced to month, claim payer and reason."""
    denials = inputs.denials(spark, data_dir)
    claims = inputs.claims_for(spark, data_dir, ops.within_lookback(denials, "denial_date", as_of, 30))
    return ops.reduced_denial_summary(denials, claims, as_of=as_of, lookback_days=30)


def denial_history_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim: all-time denial rows, latest denial date and any open denial."""
    return ops.denial_history_per_claim(inputs.denials(spark, data_dir))


def denial_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged claims denied at least once, per claim payer."""
    return ops.denial_rate_by(inputs.claims(spark, data_dir), inputs.denials(spark, data_dir), "payer_id")


def denial_rate_by_service_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged claims denied at least once, per procedure code."""
    return ops.denial_rate_by(inputs.claims(spark, data_dir), inputs.denials(spark, data_dir), "procedure_code")


def denial_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reason code, the share of all staged claims denied for that reason."""
    return ops.denial_rate_by_reason(inputs.claim_ids(spark, data_dir), inputs.denials(spark, data_dir))


def denial_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denials per Monday-start week and category over all time."""
    return ops.denial_weekly_trend(inputs.denials(spark, data_dir))


def recovery_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appeal outcomes and recovered dollars per denial category."""
    return ops.recovery_by_category(inputs.denials(spark, data_dir))


def days_to_resolve_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of days to resolve, per category."""
    return ops.days_to_resolve_percentiles(inputs.denials(spark, data_dir))


def duplicate_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial ids loaded more than once, with the amount they inflate."""
    return ops.duplicate_denials(inputs.denials(spark, data_dir))


def orphan_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denials whose claim is not among the staged claims."""
    return ops.orphan_denials(inputs.denials(spark, data_dir), inputs.claim_ids(spark, data_dir))


def appeal_worklist(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Open denials ranked by denied amount within each claim payer.

    Only the claims named by open denials are staged, for their payer.
    """
    denials = inputs.denials(spark, data_dir)
    claims = inputs.claims_for(spark, data_dir, denials.where("is_open"))
    return ops.appeal_worklist(denials, claims, as_of)


def denial_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of billed claims denied at least once, per claim payer."""
    return ops.denial_rate_by_month(inputs.claims(spark, data_dir), inputs.denials(spark, data_dir))


def denial_appeal_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appealed denials and mean days to appeal and to resolve, per claim payer and reason."""
    denials = inputs.denials(spark, data_dir)
    claims = inputs.claims_for(spark, data_dir, denials.where("appeal_date is not null"))
    return ops.denial_appeal_turnaround(denials, claims)
