"""Charge lines, adjustments, ledgers and double billing, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from rcmspark.operators import charges as ops
from rcmspark.operators import staging
from rcmspark.sources.schemas import CHARGES, PAYMENTS, REMITTANCE_LINES

DAY = dt.date(2024, 5, 1)
NOW = dt.datetime(2024, 5, 2)


def charged(spark, rows):
    return staging.stage_charges(spark.createDataFrame([(i, c, 1, code, date, 1, amount and D(amount), NOW) for i, c, code, date, amount in rows], CHARGES))


def remitted(spark):
    rows = [
        (1, 50, 1, D("60"), [(" co-45 ", D("40")), None, ("PR-1", None)]), (1, 50, 1, D("60"), [(" co-45 ", D("40")), None, ("PR-1", None)]),
        (2, 50, 2, D("10"), []), (3, 51, 3, D("31"), None), (4, 51, 9, None, [(None, D("5"))]), (5, 51, None, D("3"), [("PR-2", D("1")), ("OA-1", D("2"))]), (6, 50, 5, D("1"), None),
    ]
    return spark.createDataFrame(rows, REMITTANCE_LINES)


CHARGED = [(1, 7, " a1 ", DAY, "100"), (2, 7, "a1", DAY, "30"), (3, 8, "B", DAY, "30"), (4, 8, "A1", DAY, "30"), (4, 8, "A1", DAY, "30"), (5, None, None, None, None)]


def test_adjustments_keep_their_place(spark):
    got = {tuple(r) for r in staging.stage_adjustments(remitted(spark)).collect()}
    assert got == {
        ("1", 1, "50", "1", "CO-45", D("40.00")), ("1", 3, "50", "1", "PR-1", None), ("4", 1, "51", "9", None, D("5.00")),
        ("5", 1, "51", None, "PR-2", D("1.00")), ("5", 2, "51", None, "OA-1", D("2.00")),
    }


def test_lines_are_settled_short_over_or_unknown(spark):
    lines = staging.stage_remittance_lines(remitted(spark))
    got = {r.charge_id: tuple(r)[1:] for r in ops.reconcile_charge_lines(charged(spark, CHARGED), lines).collect()}
    zero = D("0.00")
    assert got == {
        "1": ("7", D("100.00"), D("60.00"), D("40.00"), zero, "SETTLED"), "2": ("7", D("30.00"), D("10.00"), zero, D("20.00"), "SHORT"),
        "3": ("8", D("30.00"), D("31.00"), zero, D("-1.00"), "OVER"), "4": ("8", D("30.00"), zero, zero, D("30.00"), "NO_REMITTANCE"),
        "5": (None, None, D("1.00"), zero, None, "UNPRICED"), "9": (None, None, zero, D("5.00"), None, "UNKNOWN_CHARGE"),
    }
    payments = staging.stage_payments(spark.createDataFrame([(50, 7, 1, DAY, None, D("71"), None, None, NOW), (51, 8, 1, DAY, None, D("35"), None, None, NOW), (52, 8, 1, DAY, None, D("1"), None, None, NOW)], PAYMENTS))
    assert [(r.payment_id, r.lines_amount) for r in ops.payments_unlike_their_lines(payments, lines).collect()] == [("51", D("34.00"))]


def test_ledger_runs_by_date_and_kind(spark):
    payments = staging.stage_payments(spark.createDataFrame([(50, 7, 1, DAY, None, D("70"), None, None, NOW), (51, 8, 1, None, None, None, None, None, NOW)], PAYMENTS))
    got = ops.claim_ledger(charged(spark, CHARGED), payments, staging.stage_adjustments(remitted(spark)))
    ledger = {(r.claim_id, r.entry_type, r.source_id, r.position): (r.entry_date, r.amount, r.balance) for r in got.collect()}
    assert ledger == {
        ("7", "CHARGE", "1", 0): (DAY, D("100.00"), D("100.00")), ("7", "CHARGE", "2", 0): (DAY, D("30.00"), D("130.00")),
        ("7", "PAYMENT", "50", 0): (DAY, D("-70.00"), D("60.00")), ("7", "ADJUSTMENT", "1", 1): (DAY, D("-40.00"), D("20.00")),
        ("8", "CHARGE", "3", 0): (DAY, D("30.00"), D("30.00")), ("8", "CHARGE", "4", 0): (DAY, D("30.00"), D("60.00")),
        ("8", "PAYMENT", "51", 0): (None, D("0.00"), D("60.00")), ("8", "ADJUSTMENT", "4", 1): (None, D("-5.00"), D("55.00")),
        ("8", "ADJUSTMENT", "5", 2): (None, D("-2.00"), D("53.00")),
    }


def test_services_on_two_claims(spark):
    claims = spark.createDataFrame([("7", "p", DAY, "PAID"), ("8", "p", None, None), ("9", "p", DAY, "VOID"), ("10", "q", DAY, "PAID")], "claim_id string, patient_id string, billed_date date, claim_status_code string")
    denials = spark.createDataFrame([("8", "DUPLICATE"), ("8", "DUPLICATE"), ("7", "CODING")], "claim_id string, denial_category string")
    got = ops.services_billed_twice(charged(spark, [*CHARGED, (6, 9, "A1", DAY, "1"), (7, 10, "A1", DAY, "1")]), claims, denials).collect()
    assert {tuple(r) for r in got} == {
        ("p", "A1", DAY, "7", 2, 2, D("130.00"), True, False), ("p", "A1", DAY, "8", 2, 1, D("30.00"), False, True),
    }
