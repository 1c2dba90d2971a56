"""Receivables jobs: aging, the AR mart and its reconciliation, AR worklists."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.functions.dates import month_ends
from rcmspark.operators import aging, payers, receivables, staging
from rcmspark.plans import inputs
from rcmspark.sources.readers import read_table
from rcmspark.sources.sinks import write_table


class ReconciliationError(RuntimeError):
    """Raised when a mart's bucket balances do not add up to its payer totals."""


def claims_with_aging(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                      bounds: tuple[int, int, int] = DEFAULTS.bounds, min_balance: Decimal = DEFAULTS.ar_min_balance,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Per claim above the balance floor: age, bucket, denial history, patient, flags."""
    return inputs.aged_claims(spark, data_dir, as_of=as_of, bounds=bounds, min_balance=min_balance, run_ts=run_ts,
                              with_patients=True)


def build_ar_aging_mart(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                        bounds: tuple[int, int, int] = DEFAULTS.bounds, min_balance: Decimal = DEFAULTS.ar_min_balance,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """The AR aging mart as a lazy plan, not written.

    The mart reads no patient attribute and the patient master holds each
    patient once, so the patient join cannot change it; the plan leaves the
    join out, which spares a shuffle of every aged claim by patient id and
    keeps one row per claim by construction.
    """
    ts = run_ts or default_run_ts(as_of)
    aged = inputs.aged_claims(spark, data_dir, as_of=as_of, bounds=bounds, min_balance=min_balance, run_ts=ts)
    return receivables.ar_aging_mart(aged, ts, claims_unique=True)


def ar_aging_mart(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                  bounds: tuple[int, int, int] = DEFAULTS.bounds, min_balance: Decimal = DEFAULTS.ar_min_balance,
                  run_ts: dt.datetime | None = None, root: str | None = None,
                  check: bool = True) -> DataFrame:
    """Rebuild the AR aging mart table in full, then reconcile the written table.

    Returns the table as read back from storage. Raises
    :class:`ReconciliationError` when some payer's buckets miss its total.
    """
    built = build_ar_aging_mart(spark, data_dir, as_of=as_of, bounds=bounds, min_balance=min_balance, run_ts=run_ts)
    mart = write_table(built, "ar_aging_mart", root=root, scope=data_dir)
    if check:
        failures = receivables.reconcile_buckets(mart).first()["failure_count"]
        if failures:
            raise ReconciliationError(f"{failures} payers fail the bucket reconciliation")
    return mart


def reconcile_ar_buckets(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """One row, ``failure_count``, for the AR aging mart (0 when it reconciles)."""
    return receivables.reconcile_buckets(build_ar_aging_mart(spark, data_dir, as_of=as_of))


def reconcile_failing_payers(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Payers whose bucket balances miss their payer total, with the variance."""
    return receivables.reconcile_failures(build_ar_aging_mart(spark, data_dir, as_of=as_of))


def ar_aging_wide(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """One row per payer name with balances in the four fixed aging ranges and the total."""
    return receivables.ar_aging_wide(inputs.aged_claims(spark, data_dir, as_of=as_of))


def ar_aging_custom_bounds(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                           bounds: tuple[int, int, int] = (15, 45, 75)) -> DataFrame:
    """Open AR by payer and bucket under caller bounds, labels derived from them."""
    aged = inputs.aged_claims(spark, data_dir, as_of=as_of, bounds=bounds)
    return receivables.ar_aging_by_bounds(aged)


def bucket_by_age(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                  bounds: tuple[int, int, int] = (15, 45, 75)) -> DataFrame:
    """Staged denials aged from their denial date to the as-of date in caller buckets."""
    aged = aging.bucket_by_age(inputs.denials(spark, data_dir), "denial_date", as_of=as_of, bounds=bounds)
    return aged.select("denial_id", "age_days", "bucket", "bucket_order")


def ar_aging_as_of_series(spark: SparkSession, data_dir: str, *, year: int = 2024) -> DataFrame:
    """AR by payer type and bucket at each month end of ``year``."""
    ends = month_ends(dt.date(year, 1, 1), dt.date(year, 12, 1))
    return receivables.ar_aging_as_of_series(inputs.claims(spark, data_dir), ends)


def top_payers_open_ar(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                       n: int = 10) -> DataFrame:
    """The payers holding the most open receivables, with their share."""
    return receivables.top_payers_open_ar(inputs.aged_claims(spark, data_dir, as_of=as_of), n)


def patient_open_balance(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Open receivables per patient, with open claims and the oldest bucket."""
    aged = inputs.aged_claims(spark, data_dir, as_of=as_of)
    return receivables.patient_open_balance(aged, inputs.patients(spark, data_dir))


def stage_claims(spark: SparkSession, data_dir: str, *, run_ts: dt.datetime | None = None,
                 publish: bool = True) -> DataFrame:
    """Current claim versions, typed and normalised, published as view ``stage_claims``."""
    staged = inputs.claims(spark, data_dir, run_ts)
    if publish:
        staged.createOrReplaceTempView("stage_claims")
    return staged


def stage_denials(spark: SparkSession, data_dir: str, *, run_ts: dt.datetime | None = None,
                  publish: bool = True) -> DataFrame:
    """Typed denial events with flags, published as view ``stage_denials``."""
    staged = inputs.denials(spark, data_dir, run_ts)
    if publish:
        staged.createOrReplaceTempView("stage_denials")
    return staged


def stage_patients(spark: SparkSession, data_dir: str, *, publish: bool = True) -> DataFrame:
    """The staged patient master, published as view ``stage_patients``."""
    staged = inputs.patients(spark, data_dir)
    if publish:
        staged.createOrReplaceTempView("stage_patients")
    return staged


def quarantine_bad_claims(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Raw claim rows dropped by staging for a NULL claim id, written apart."""
    rows = staging.quarantine_claims(read_table(spark, data_dir, "raw_claims"))
    return write_table(rows, "quarantine_claims", root=root, scope=data_dir)


def claims_without_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged claims whose patient is NULL or missing from the patient master."""
    known = inputs.patients(spark, data_dir).select("patient_id")
    return inputs.claims(spark, data_dir).join(known, "patient_id", "left_anti").select(
        "claim_id", "patient_id", "payer_id", "outstanding_balance"
    )


def credit_balance_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims paid or adjusted beyond their billed amount, which owe money back."""
    staged = inputs.claims(spark, data_dir)
    return staged.where(F.col("outstanding_balance") < 0).select(
        "claim_id", "payer_id", "claim_status_code", "outstanding_balance",
        (-F.col("outstanding_balance")).cast("decimal(14,2)").alias("credit"),
    )


def ar_worklist(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Open claims over 90 days or with an open denial, ranked by balance within payer."""
    return receivables.ar_worklist(inputs.aged_claims(spark, data_dir, as_of=as_of))


def days_in_ar_by_payer(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                        window_days: int = 90) -> DataFrame:
    """Days in A/R per payer: open AR over average daily billing in the trailing window."""
    return receivables.days_in_ar(inputs.claims(spark, data_dir), as_of, window_days)


def payer_dimension(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """One clean row per payer, written as table ``payer_dimension``."""
    return write_table(payers.payer_dimension(inputs.claims(spark, data_dir)), "payer_dimension", root=root, scope=data_dir)
