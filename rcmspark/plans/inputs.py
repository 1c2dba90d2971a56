"""Staged inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.operators import aging, staging
from rcmspark.sources.readers import read_table


def claims(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return staging.stage_claims(read_table(spark, data_dir, "raw_claims"), run_ts or default_run_ts())


def claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the staged claims: every non-NULL raw claim id, once, as text.

    Staging keeps one version of every claim with an id, so the set of ids
    needs no version choice; ``distinct`` combines map-side before its shuffle.
    """
    return staging.staged_claim_ids(read_table(spark, data_dir, "raw_claims"))


def claims_for(spark: SparkSession, data_dir: str, referencing: DataFrame,
               run_ts: dt.datetime | None = None) -> DataFrame:
    """Staged claims restricted to the claim ids that ``referencing`` names."""
    return staging.stage_claims_for(read_table(spark, data_dir, "raw_claims"), referencing, run_ts or default_run_ts())


def denials(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return staging.stage_denials(read_table(spark, data_dir, "raw_denials"), run_ts or default_run_ts())


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_patients(read_table(spark, data_dir, "patients"))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_payments(read_table(spark, data_dir, "payments"))


def referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_referrals(read_table(spark, data_dir, "referrals"))


def therapies(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_therapies(read_table(spark, data_dir, "therapies"))


def per_diems(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_per_diems(read_table(spark, data_dir, "per_diem_charges"))


def charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_charges(read_table(spark, data_dir, "charges"))


def remittance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_remittance_lines(read_table(spark, data_dir, "remittance_lines"))


def adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_adjustments(read_table(spark, data_dir, "remittance_lines"))


def aged_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = DEFAULTS.as_of,
    bounds: tuple[int, int, int] = DEFAULTS.bounds,
    min_balance: Decimal = DEFAULTS.ar_min_balance,
    run_ts: dt.datetime | None = None,
    with_patients: bool = False,
) -> DataFrame:
    """Claims with aging from the staged claims and denials, and the patients on request.

    Reports that read no patient attribute leave the patient join out: the
    patient master holds each patient once, so the join changes no row, and
    skipping it spares a shuffle of every aged claim by patient id.
    """
    ts = run_ts or default_run_ts(as_of)
    return aging.claims_with_aging(
        claims(spark, data_dir, ts),
        denials(spark, data_dir, ts),
        patients(spark, data_dir) if with_patients else None,
        as_of=as_of,
        bounds=bounds,
        min_balance=min_balance,
        run_ts=ts,
    )
