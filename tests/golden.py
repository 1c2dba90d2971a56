"""A small hand-worked billing case: claims, denials and patients of two payers.

All rows are made up for the tests. Payer A is Alpha / COMMERCIAL and payer B
is Beta / MEDICARE; patients P1 to P3 exist, P9 does not. The as-of date is
2024-06-30 and every other parameter has its default.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

AS_OF = dt.date(2024, 6, 30)

CLAIM_SCHEMA = (
    "claim_id string, patient_id string, payer_id string, order_id string, service_date date, billed_date date, "
    "paid_date date, posted_date date, billed_amount decimal(12,2), allowed_amount decimal(12,2), "
    "paid_amount decimal(12,2), adjustment_amount decimal(12,2), patient_responsibility decimal(12,2), "
    "claim_status_code string, primary_icd10_code string, procedure_code string, revenue_code string, "
    "place_of_service_code string, payer_name string, payer_type string, plan_name string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
DENIAL_SCHEMA = (
    "denial_id string, claim_id string, patient_id string, payer_id string, denial_date date, appeal_date date, "
    "resolved_date date, denial_reason_code string, denial_reason_description string, denial_category string, "
    "appeal_status string, appeal_amount decimal(12,2), recovered_amount decimal(12,2), "
    "denied_amount decimal(12,2), created_at timestamp_ntz"
)
PATIENT_SCHEMA = (
    "patient_id string, patient_name string, date_of_birth date, primary_insurance_id string, "
    "secondary_insurance_id string"
)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def m(s):
    return None if s is None else Decimal(s)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


PAYERS = {"A": ("Alpha", "COMMERCIAL"), "B": ("Beta", "MEDICARE")}

# claim_id, patient, payer, billed, paid_date, billed_amt, paid_amt, adjustment, status, updated_at
_CLAIMS = [
    ("C1", "P1", "A", "2024-05-31", None, "999.00", None, None, "billed", "2024-06-01"),
    ("C1", "P1", "A", "2024-05-31", None, "777.00", None, None, "billed", None),
    ("C1", "P1", "A", "2024-05-31", None, "100.00", None, None, "billed", "2024-06-02"),
    ("C2", "P1", "A", "2024-05-30", None, "200.00", "50.00", None, "partial", "2024-06-02"),
    ("C3", "P2", "A", "2024-05-01", None, "300.00", None, "50.00", "denied", "2024-06-02"),
    ("C4", "P2", "A", "2024-04-30", None, "400.00", None, None, "billed", "2024-06-02"),
    ("C5", "P3", "B", "2024-04-01", None, "500.00", None, None, "billed", "2024-06-02"),
    ("C6", "P3", "B", "2024-03-31", None, "600.00", None, None, "billed", "2024-06-02"),
    ("C7", "P9", "B", "2024-07-01", None, "70.00", None, None, "billed", "2024-06-02"),
    ("C8", "P3", "B", None, None, "30.00", None, None, "billed", "2024-06-02"),
    ("C9", "P2", "A", "2024-01-01", "2024-01-11", "150.00", "50.00", None, "partial", "2024-06-02"),
    ("C10", "P1", "A", "2024-06-01", None, "100.00", "99.99", None, "partial", "2024-06-02"),
    ("C11", "P1", "A", "2024-06-01", None, "100.00", "120.00", None, "partial", "2024-06-02"),
    ("C12", "P1", "A", "2024-06-01", "2024-06-10", "100.00", "80.00", None, "paid", "2024-06-02"),
    ("C13", "P3", "B", "2024-06-30", None, "100.00", None, None, None, "2024-06-02"),
    ("C14", "P3", "B", "2024-06-01", None, "100.00", None, None, "void", "2024-06-02"),
    ("C15", "P3", "B", "2024-06-01", None, "100.00", None, None, "written_off", "2024-06-02"),
    (None, "P1", "A", "2024-06-01", None, "100.00", None, None, "billed", "2024-06-02"),
]

# denial_id, claim, patient, payer, denial_date, resolved, reason, appeal_status, denied, recovered
_DENIALS = [
    ("N1", "C3", "P2", "A", "2024-04-01", "2024-04-11", "co-16", "overturned", "100.00", "75.00"),
    ("N2", "C3", "P2", "A", "2024-04-20", None, "CO-16", "pending", "50.00", None),
    ("N3", "C4", "P2", "A", "2024-03-31", None, "CO-50", "not_appealed", "400.00", None),
    ("N4", "C2", "P1", "B", "2024-04-15", "2024-05-15", "CO-50", "upheld", "80.00", "0.00"),
    ("N5", "C5", "P3", "B", "2024-06-05", None, "CO-16", None, "500.00", None),
    ("N6", "C99", "P1", "A", "2024-06-10", None, "CO-16", "pending", "40.00", None),
    ("N7", "C1", "P1", "A", "2024-07-02", None, "CO-16", "pending", "10.00", None),
    (None, "C6", "P3", "B", "2024-06-10", None, "CO-16", "pending", "5.00", None),
]


def claim_rows():
    rows = []
    for cid, pat, payer, billed, paid_date, amt, paid, adj, status, upd in _CLAIMS:
        name, ptype = PAYERS[payer]
        rows.append(
            (cid, pat, payer, None, None, d(billed), d(paid_date), None, m(amt), None, m(paid), m(adj), None,
             status, None, None, None, None, name, ptype, None, ts("2024-05-01T00:00:00"),
             ts(f"{upd}T00:00:00") if upd else None)
        )
    return rows


def denial_rows():
    return [
        (did, cid, pat, payer, d(dd), None, d(res), reason, None, None, status, None, m(rec), m(amt),
         ts("2024-06-01T00:00:00"))
        for did, cid, pat, payer, dd, res, reason, status, amt, rec in _DENIALS
    ]


def patient_rows():
    return [(p, f"Patient {p}", dt.date(1950, 1, 1), None, None) for p in ("P1", "P2", "P3")]


def frames(spark):
    return (
        spark.createDataFrame(claim_rows(), CLAIM_SCHEMA),
        spark.createDataFrame(denial_rows(), DENIAL_SCHEMA),
        spark.createDataFrame(patient_rows(), PATIENT_SCHEMA),
    )
