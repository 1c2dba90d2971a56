"""Declared schemas of the raw extracts.

Reading with a declared schema, rather than inferring one, fixes the types the
staging casts start from and lets the Parquet reader skip every column a job
does not use. Columns the jobs never read (such as free-text claim remarks) are
left out, so they are never scanned.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(spec: str) -> StructType:
    kinds = {
        "id": LongType(),
        "date": DateType(),
        "money": MONEY,
        "text": StringType(),
        "ts": TimestampNTZType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


RAW_CLAIMS = _schema(
    "claim_id id, patient_id id, payer_id id, order_id id,"
    "service_date date, billed_date date, paid_date date, posted_date date,"
    "billed_amount money, allowed_amount money, paid_amount money,"
    "adjustment_amount money, patient_responsibility money,"
    "claim_status_code text, primary_icd10_code text, procedure_code text,"
    "revenue_code text, place_of_service_code text, payer_name text,"
    "payer_type text, plan_name text, created_at ts, updated_at ts"
)

# Raw claims with the free-text remarks, for jobs that compare whole raw rows.
RAW_CLAIMS_WITH_REMARKS = _schema(
    "claim_id id, patient_id id, payer_id id, order_id id,"
    "service_date date, billed_date date, paid_date date, posted_date date,"
    "billed_amount money, allowed_amount money, paid_amount money,"
    "adjustment_amount money, patient_responsibility money,"
    "claim_status_code text, primary_icd10_code text, procedure_code text,"
    "revenue_code text, place_of_service_code text, payer_name text,"
    "payer_type text, plan_name text, created_at ts, updated_at ts, remarks text"
)

RAW_DENIALS = _schema(
    "denial_id id, claim_id id, patient_id id, payer_id id,"
    "denial_date date, appeal_date date, resolved_date date,"
    "denial_reason_code text, denial_reason_description text,"
    "denial_category text, appeal_status text,"
    "appeal_amount money, recovered_amount money, denied_amount money, created_at ts"
)

PAYMENTS = _schema(
    "payment_id id, claim_id id, payer_id id, posted_date date, deposit_date date,"
    "payment_amount money, payment_method text, check_number text, created_at ts"
)

PATIENTS = _schema(
    "patient_id id, patient_name text, date_of_birth date,"
    "primary_insurance_id text, secondary_insurance_id text"
)

REFERRALS = _schema(
    "referral_id id, patient_id id, referral_date date, start_date date,"
    "therapy_type text, referral_source text, referral_status text, created_at ts"
)

THERAPIES = _schema(
    "therapy_id id, patient_id id, referral_id id, therapy_type text,"
    "start_date date, end_date date, discharge_reason text"
)

CHARGES = _schema(
    "charge_id id, claim_id id, line_number id, procedure_code text, service_date date,"
    "units id, charge_amount money, created_at ts"
)

REMITTANCE_LINES = StructType(
    [*_schema("remittance_line_id id, payment_id id, charge_id id, paid_amount money").fields,
     StructField("adjustments", ArrayType(_schema("reason_code text, amount money")), True)]
)

PER_DIEM_CHARGES = _schema(
    "per_diem_id id, therapy_id id, from_date date, to_date date, units id, daily_rate money, created_at ts"
)

DENIAL_REASONS = _schema("reason_code text, description text, denial_category text, group_code text")

DIAGNOSIS_CODES = _schema("icd10_code text, description text, chapter text")

RAW_TABLES: dict[str, StructType] = {
    "raw_claims": RAW_CLAIMS,
    "raw_denials": RAW_DENIALS,
    "payments": PAYMENTS,
    "patients": PATIENTS,
    "referrals": REFERRALS,
    "therapies": THERAPIES,
    "charges": CHARGES,
    "remittance_lines": REMITTANCE_LINES,
    "per_diem_charges": PER_DIEM_CHARGES,
    "denial_reasons": DENIAL_REASONS,
    "diagnosis_codes": DIAGNOSIS_CODES,
}
