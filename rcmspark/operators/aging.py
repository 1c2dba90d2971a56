"""Claim aging: age, bucket, denial history, patient attributes and flags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.functions.aging import age_days, aging_bucket
from rcmspark.operators.staging import CLOSED_CLAIM_STATUSES, run_ts_col

AGED_CLAIM_COLUMNS = [
    "claim_id", "patient_id", "payer_id", "order_id", "patient_name", "date_of_birth",
    "service_date", "billed_date", "paid_date",
    "billed_amount", "allowed_amount", "paid_amount", "adjustment_amount", "outstanding_balance",
    "payer_name", "payer_type", "plan_name", "claim_status_code", "primary_diagnosis_code",
    "procedure_code", "days_outstanding", "ar_aging_bucket", "ar_aging_bucket_order",
    "total_denials", "has_open_denial", "most_recent_denial_date", "has_been_denied",
    "is_paid", "is_open_ar", "_loaded_at",
]


def denial_history(denials: DataFrame) -> DataFrame:
    """Per claim over all time: row count, latest denial date, any denial still open.

    Aggregating before the join keeps the claim side from fanning out and lets
    the count run as a partial aggregate on each task.
    """
    return (
        denials.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("total_denials"),
            F.max("denial_date").alias("most_recent_denial_date"),
            F.bool_or("is_open").alias("has_open_denial"),
        )
    )


def above_min_balance(claims: DataFrame, min_balance: Decimal = DEFAULTS.ar_min_balance) -> DataFrame:
    """Claims owing strictly more than the floor (zero and credit balances drop)."""
    return claims.where(F.col("outstanding_balance") > F.lit(Decimal(str(min_balance))))


def with_aging(
    claims: DataFrame, as_of: dt.date, bounds: tuple[int, int, int] = DEFAULTS.bounds
) -> DataFrame:
    """Add ``days_outstanding`` (to paid date, else as-of), bucket label and order."""
    aged = claims.select("*", age_days("billed_date", "paid_date", as_of).alias("days_outstanding"))
    label, order = aging_bucket("days_outstanding", bounds)
    return aged.select("*", label.alias("ar_aging_bucket"), order.alias("ar_aging_bucket_order"))


def with_claim_flags(claims: DataFrame) -> DataFrame:
    """``is_paid`` and ``is_open_ar``; a NULL status makes ``is_open_ar`` false."""
    status = F.col("claim_status_code")
    return claims.select(
        "*",
        F.coalesce(status == "PAID", F.lit(False)).alias("is_paid"),
        F.coalesce((F.col("outstanding_balance") > 0) & ~status.isin(*CLOSED_CLAIM_STATUSES), F.lit(False)).alias(
            "is_open_ar"
        ),
    )


def claims_with_aging(
    claims: DataFrame,
    denials: DataFrame,
    patients: DataFrame | None = None,
    *,
    as_of: dt.date = DEFAULTS.as_of,
    bounds: tuple[int, int, int] = DEFAULTS.bounds,
    min_balance: Decimal = DEFAULTS.ar_min_balance,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Staged claims above the balance floor with age, bucket, denial history and patient.

    Joins are left joins on the claim and patient ids, so claims without
    denials or without a patient record stay. Neither join side is broadcast
    by force: both grow with the data, and adaptive execution switches to a
    broadcast join only when the runtime size is small. The claims arrive
    partitioned by claim id from the version choice, so the denial-history
    join shuffles only the (already aggregated) history side. Without
    ``patients`` the patient columns are NULL and no patient join runs.
    """
    base = with_claim_flags(with_aging(above_min_balance(claims, min_balance), as_of, bounds))
    history = denial_history(denials)
    joined = base.join(history, "claim_id", "left")
    if patients is not None:
        joined = joined.join(patients.select("patient_id", "patient_name", "date_of_birth"), "patient_id", "left")
    else:
        joined = joined.select(
            "*", F.lit(None).cast("string").alias("patient_name"), F.lit(None).cast("date").alias("date_of_birth")
        )
    total = F.coalesce(F.col("total_denials"), F.lit(0).cast("bigint"))
    claim_part = AGED_CLAIM_COLUMNS[: AGED_CLAIM_COLUMNS.index("total_denials")]
    return joined.select(
        *claim_part,
        total.alias("total_denials"),
        F.coalesce(F.col("has_open_denial"), F.lit(False)).alias("has_open_denial"),
        "most_recent_denial_date",
        (total > 0).alias("has_been_denied"),
        "is_paid",
        "is_open_ar",
        run_ts_col(run_ts or default_run_ts(as_of)).alias("_loaded_at"),
    )


def bucket_by_age(
    df: DataFrame,
    start_col: str,
    end_col: str | None = None,
    *,
    as_of: dt.date = DEFAULTS.as_of,
    bounds: tuple[int, int, int] = DEFAULTS.bounds,
    age_col: str = "age_days",
    bucket_col: str = "bucket",
    order_col: str = "bucket_order",
) -> DataFrame:
    """Age any dated table into buckets whose labels derive from ``bounds``.

    Without ``end_col`` the age always runs to ``as_of``.
    """
    aged = df.withColumn(age_col, age_days(start_col, end_col, as_of))
    label, order = aging_bucket(age_col, bounds)
    return aged.withColumn(bucket_col, label).withColumn(order_col, order)
