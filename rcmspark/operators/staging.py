"""Staging: typed, normalised tables from the raw extracts.

Each stager casts every column it keeps to its declared type (ANSI casts, so a
malformed date or amount fails the job instead of turning NULL), trims and
upper-cases codes, drops rows without their key and keeps the columns in a
fixed order. Claims keep one current version per claim; denials are not
deduplicated, because a repeated denial row is part of what the marts report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.config import default_run_ts
from rcmspark.functions.text import normalize_code
from rcmspark.operators.cleaning import conform, drop_null_keys, normalize_text, stage_table

MONEY = "decimal(12,2)"

# Column order of staged claims.
STAGED_CLAIM_COLUMNS = [
    "claim_id", "patient_id", "payer_id", "order_id",
    "service_date", "billed_date", "paid_date", "posted_date",
    "billed_amount", "allowed_amount", "paid_amount", "adjustment_amount",
    "patient_responsibility", "outstanding_balance",
    "claim_status_code", "primary_diagnosis_code", "procedure_code",
    "revenue_code", "place_of_service_code",
    "payer_name", "payer_type", "plan_name",
    "created_at", "updated_at", "_loaded_at",
]

# Statuses that close a claim for receivables.
CLOSED_CLAIM_STATUSES = ["PAID", "WRITTEN_OFF", "VOID"]
# Appeal statuses that resolve a denial.
RESOLVED_APPEAL_STATUSES = ["UPHELD", "OVERTURNED"]


def run_ts_col(run_ts: dt.datetime | None) -> Column:
    """Load stamp as a ``timestamp`` literal."""
    return F.lit(run_ts or default_run_ts()).cast("timestamp")


def id_text(name: str) -> Column:
    """Id as its decimal text."""
    return F.col(name).cast("string").alias(name)


def outstanding_balance(billed="billed_amount", paid="paid_amount", adjusted="adjustment_amount") -> Column:
    """Billed minus paid minus adjustment, each NULL read as 0; may be negative."""
    zero = F.lit(0).cast(MONEY)
    return (
        F.coalesce(F.col(billed), zero) - F.coalesce(F.col(paid), zero) - F.coalesce(F.col(adjusted), zero)
    ).cast("decimal(14,2)")


# Raw claim columns as staged, in output order (the diagnosis code is renamed).
CLAIM_SCHEMA = {
    "claim_id": "string", "patient_id": "string", "payer_id": "string", "order_id": "string",
    "service_date": "date", "billed_date": "date", "paid_date": "date", "posted_date": "date",
    "billed_amount": MONEY, "allowed_amount": MONEY, "paid_amount": MONEY, "adjustment_amount": MONEY,
    "patient_responsibility": MONEY,
    "claim_status_code": "string", "primary_diagnosis_code": "string", "procedure_code": "string",
    "revenue_code": "string", "place_of_service_code": "string",
    "payer_name": "string", "payer_type": "string", "plan_name": "string",
    "created_at": "timestamp_ntz", "updated_at": "timestamp_ntz",
}
CLAIM_CODES = [
    "claim_status_code", "primary_diagnosis_code", "procedure_code", "revenue_code",
    "place_of_service_code", "payer_type",
]
CLAIM_LABELS = ["payer_name", "plan_name"]


def with_outstanding_balance(claims: DataFrame) -> DataFrame:
    """Add ``outstanding_balance``: billed minus paid minus adjustment, NULLs as 0."""
    return claims.select("*", outstanding_balance().alias("outstanding_balance"))


def typed_claims(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every raw claim version with a key, typed and normalised, before version choice."""
    conformed = conform(drop_null_keys(raw, "claim_id"), CLAIM_SCHEMA, {"primary_icd10_code": "primary_diagnosis_code"})
    typed = normalize_text(conformed, CLAIM_CODES, CLAIM_LABELS)
    extra = {"outstanding_balance": outstanding_balance(), "_loaded_at": run_ts_col(run_ts)}
    return typed.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in STAGED_CLAIM_COLUMNS])


def version_order(columns: list[str]) -> list[Column]:
    """Ordering that ranks the current claim version first.

    Latest ``updated_at`` wins and a NULL one loses; ties go to the later
    ``created_at``, then to the remaining columns in output order, each
    descending with NULLs last (the load stamp is the same on every row and
    is left out). Identical rows tie completely, so an exact repeat of a row
    counts once.
    """
    return [F.col(c).desc_nulls_last() for c in version_order_columns(columns)]


def version_order_columns(columns: list[str]) -> list[str]:
    """Columns of the version order, most significant first."""
    rest = [c for c in columns if c not in ("claim_id", "updated_at", "created_at", "_loaded_at")]
    return ["updated_at", "created_at", *rest]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a group limit on both sides of the
    shuffle, so each task forwards at most one row per key.
    """
    w = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(*order)
    ranked = df.select("*", F.row_number().over(w).alias("_rank"))
    return ranked.where(F.col("_rank") == 1).select(*df.columns)


def stage_claims(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One current row per claim, typed and normalised, with its outstanding balance."""
    typed = typed_claims(raw, run_ts)
    return latest_per_key(typed, "claim_id", version_order(STAGED_CLAIM_COLUMNS))


def stage_claims_for(raw: DataFrame, claim_ids: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Current versions of only the claims named in ``claim_ids`` (a ``claim_id`` column).

    All versions of a named claim are kept, so the version chosen is the one
    full staging would choose; claims nobody asks for are never sorted. When
    the id side is small, adaptive execution broadcasts it and the semi join
    filters claim versions before their shuffle; otherwise the semi join and
    the version choice share one shuffle on the claim id.
    """
    typed = typed_claims(raw, run_ts)
    ids = claim_ids.select("claim_id").where(F.col("claim_id").isNotNull())
    wanted = typed.join(ids, "claim_id", "left_semi")
    return latest_per_key(wanted, "claim_id", version_order(STAGED_CLAIM_COLUMNS))


def staged_claim_ids(raw: DataFrame) -> DataFrame:
    """The claim ids staging keeps, without choosing versions: distinct non-NULL ids as text."""
    return drop_null_keys(raw, "claim_id").select(id_text("claim_id")).distinct()


def quarantine_claims(raw: DataFrame) -> DataFrame:
    """Raw claim rows staging drops for a NULL claim id, repeats kept, with the reason."""
    return raw.where(F.col("claim_id").isNull()).select(
        id_text("patient_id"),
        id_text("payer_id"),
        F.col("billed_date").cast("date").alias("billed_date"),
        F.col("billed_amount").cast(MONEY).alias("billed_amount"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.lit("NULL_CLAIM_ID").alias("reason"),
    )


STAGED_DENIAL_COLUMNS = [
    "denial_id", "claim_id", "patient_id", "payer_id",
    "denial_date", "appeal_date", "resolved_date",
    "denial_reason_code", "denial_reason_description", "denial_category", "appeal_status",
    "appeal_amount", "recovered_amount", "denied_amount",
    "is_recovered", "is_open", "created_at", "_loaded_at",
]


DENIAL_SCHEMA = {
    "denial_id": "string", "claim_id": "string", "patient_id": "string", "payer_id": "string",
    "denial_date": "date", "appeal_date": "date", "resolved_date": "date",
    "denial_reason_code": "string", "denial_reason_description": "string", "denial_category": "string",
    "appeal_status": "string", "appeal_amount": MONEY, "recovered_amount": MONEY, "denied_amount": MONEY,
    "created_at": "timestamp_ntz",
}


def with_denial_flags(denials: DataFrame) -> DataFrame:
    """Add ``is_recovered`` and ``is_open`` from the normalised appeal status.

    ``is_open``: no resolved date and an appeal status other than UPHELD or
    OVERTURNED. A NULL status leaves the comparison unknown, which reads as
    not open; an empty or unknown status is open. Neither flag is ever NULL.
    """
    status = F.col("appeal_status")
    return denials.select(
        "*",
        F.coalesce(status == "OVERTURNED", F.lit(False)).alias("is_recovered"),
        F.coalesce(
            F.col("resolved_date").isNull() & ~status.isin(*RESOLVED_APPEAL_STATUSES), F.lit(False)
        ).alias("is_open"),
    )


def stage_denials(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Typed, normalised denial events with recovered and open flags; repeats stay."""
    typed = stage_table(
        raw, DENIAL_SCHEMA, "denial_id",
        codes=["denial_reason_code", "denial_category", "appeal_status"],
        labels=["denial_reason_description"],
    )
    flagged = with_denial_flags(typed).select("*", run_ts_col(run_ts).alias("_loaded_at"))
    return flagged.select(*STAGED_DENIAL_COLUMNS)


PATIENT_SCHEMA = {
    "patient_id": "string", "patient_name": "string", "date_of_birth": "date",
    "primary_insurance_id": "string", "secondary_insurance_id": "string",
}
PAYMENT_SCHEMA = {
    "payment_id": "string", "claim_id": "string", "payer_id": "string", "posted_date": "date",
    "deposit_date": "date", "payment_amount": MONEY, "payment_method": "string", "check_number": "string",
    "created_at": "timestamp_ntz",
}
REFERRAL_SCHEMA = {
    "referral_id": "string", "patient_id": "string", "referral_date": "date", "start_date": "date",
    "therapy_type": "string", "referral_source": "string", "referral_status": "string",
    "created_at": "timestamp_ntz",
}
THERAPY_SCHEMA = {
    "therapy_id": "string", "patient_id": "string", "referral_id": "string", "therapy_type": "string",
    "start_date": "date", "end_date": "date", "discharge_reason": "string",
}


def stage_patients(raw: DataFrame) -> DataFrame:
    """The five patient columns the aging reads, ids as text, names trimmed."""
    return stage_table(raw, PATIENT_SCHEMA, "patient_id", labels=["patient_name"])


def stage_payments(raw: DataFrame) -> DataFrame:
    """One row per payment id; methods normalised; reversals and unapplied cash kept.

    Rows sharing a payment id are copies, so any one of them stands for all.
    """
    return stage_table(
        raw, PAYMENT_SCHEMA, "payment_id", codes=["payment_method"], labels=["check_number"], one_per_key=True
    )


def stage_referrals(raw: DataFrame) -> DataFrame:
    """One row per referral id (repeats are copies); type and status normalised."""
    return stage_table(
        raw, REFERRAL_SCHEMA, "referral_id", codes=["therapy_type", "referral_status"], labels=["referral_source"],
        one_per_key=True,
    )


def stage_therapies(raw: DataFrame) -> DataFrame:
    """Therapy episodes as given: ids as text, type normalised, reason trimmed."""
    return stage_table(raw, THERAPY_SCHEMA, codes=["therapy_type"], labels=["discharge_reason"])


CHARGE_SCHEMA = {
    "charge_id": "string", "claim_id": "string", "line_number": "bigint", "procedure_code": "string",
    "service_date": "date", "units": "bigint", "charge_amount": MONEY, "created_at": "timestamp_ntz",
}
PER_DIEM_SCHEMA = {
    "per_diem_id": "string", "therapy_id": "string", "from_date": "date", "to_date": "date",
    "units": "bigint", "daily_rate": MONEY,
}
REMITTANCE_SCHEMA = {"remittance_line_id": "string", "payment_id": "string", "charge_id": "string", "paid_amount": MONEY}


def stage_charges(raw: DataFrame) -> DataFrame:
    """One row per charge id (repeats are copies); the procedure code normalised."""
    return stage_table(raw, CHARGE_SCHEMA, "charge_id", codes=["procedure_code"], one_per_key=True)


def stage_per_diems(raw: DataFrame) -> DataFrame:
    """Daily charges of therapy episodes, typed, ids as text."""
    return stage_table(raw, PER_DIEM_SCHEMA, "per_diem_id")


def stage_remittance_lines(raw: DataFrame) -> DataFrame:
    """One row per remittance line (repeats are copies), ids as text, with its list of adjustments."""
    once = drop_null_keys(raw, "remittance_line_id").dropDuplicates(["remittance_line_id"])
    return once.select(*[F.col(c).cast(t).alias(c) for c, t in REMITTANCE_SCHEMA.items()], "adjustments")


def stage_adjustments(raw: DataFrame) -> DataFrame:
    """One row per adjustment of a remittance line, with its place in the line's list from 1.

    NULL entries give no row but keep their place; an entry whose fields are
    NULL stays.
    """
    entries = stage_remittance_lines(raw).select(
        "remittance_line_id", "payment_id", "charge_id", F.posexplode("adjustments").alias("position", "entry")
    )
    return entries.where(F.col("entry").isNotNull()).select(
        "remittance_line_id", (F.col("position") + 1).alias("position"), "payment_id", "charge_id",
        normalize_code("entry.reason_code").alias("reason_code"), F.col("entry.amount").cast(MONEY).alias("amount"),
    )
