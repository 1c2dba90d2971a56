"""Collection curves, forecasts, matched cash and referrals followed to cash, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from rcmspark.operators.collections import cash_forecast, collection_waterfall, match_unapplied_cash
from rcmspark.operators.referrals import referral_to_cash, referral_to_start

CLAIMS = "claim_id string, patient_id string, payer_id string, payer_type string, service_date date, billed_date date, posted_date date, billed_amount decimal(12,2), paid_amount decimal(12,2)"
PAYMENTS = "payment_id string, claim_id string, payer_id string, posted_date date, payment_amount decimal(12,2)"
REFERRALS = "referral_id string, patient_id string, referral_source string, therapy_type string, referral_date date, start_date date"


def day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def claim(name, billed=None, amount=None, kind=None, *, patient=None, payer=None, service=None, posted=None, paid=None):
    return name, patient, payer, kind, day(service), day(billed), day(posted), amount and D(amount), paid and D(paid)


def payment(name, of, posted, amount, payer=None):
    return name, of, payer, day(posted), amount and D(amount)


def test_waterfall_and_forecast(spark):
    claims = spark.createDataFrame([
        claim("a", "2024-10-05", "100", "X"), claim("b", "2024-10-31", "60", "X"), claim("c", "2024-11-02", "200", "X"),
        claim("d", "2024-12-31", None), claim("late", "2025-01-01", "999", "X"), claim("early", "2023-12-31", "999", "X"),
    ], CLAIMS)
    payments = spark.createDataFrame([
        payment("1", "a", "2024-09-30", "10"), payment("2", "a", "2024-12-01", "50"), payment("3", "b", "2024-12-09", "-20"),
        payment("4", "c", "2024-11-30", "70"), payment("5", "c", "2025-01-01", "130"), payment("6", "d", "2024-12-31", "5"), payment("7", None, "2024-12-31", "8"),
    ], PAYMENTS)
    curve = collection_waterfall(claims, payments, dt.date(2024, 1, 1))
    october, november, december = (dt.date(2024, m, 1) for m in (10, 11, 12))
    assert {tuple(r) for r in curve.collect()} == {
        (october, "X", 0, D("160.00"), D("10.00"), D("10.00"), D("6.25")),
        (october, "X", 1, D("160.00"), D("0.00"), D("10.00"), D("6.25")),
        (october, "X", 2, D("160.00"), D("30.00"), D("40.00"), D("25.00")),
        (november, "X", 0, D("200.00"), D("70.00"), D("70.00"), D("35.00")),
        (november, "X", 1, D("200.00"), D("0.00"), D("70.00"), D("35.00")),
        (december, None, 0, D("0.00"), D("5.00"), D("5.00"), None),
    }
    ahead = {(r.forecast_month.month, r.payer_type): r.expected_cash for r in cash_forecast(curve, months=3).collect()}
    # In January, November's billing is two months old: 200 * 30 / 160. Nothing is known of later months.
    assert ahead == {(1, "X"): 37.5, (2, "X"): 0, (3, "X"): 0, (1, None): 0, (2, None): 0, (3, None): 0}


def test_unapplied_cash_goes_to_the_nearest_claim_of_equal_gap(spark):
    claims = spark.createDataFrame([
        claim("10", payer="P", paid="50", posted="2024-03-01"), claim("2", payer="P", paid="80", posted="2024-03-09"), claim("3", payer="P", paid="50"),
        claim("4", payer="Q", paid="50", posted="2024-03-05"), claim("5", payer="P", paid="9"), claim("6", payer="P", paid="9"), claim("7", payer=None, paid="50"),
    ], CLAIMS)
    payments = spark.createDataFrame([
        payment("applied", "2", "2024-03-02", "30"), payment("middle", None, "2024-03-05", "50", "P"), payment("first", None, "2024-02-01", "50", "P"),
        payment("undated", None, None, "50", "P"), payment("only undated", None, "2024-03-01", "9", "P"), payment("none", None, "2024-03-01", "51", "P"),
        payment("patient", None, "2024-03-01", "50"), payment("reversal", None, "2024-03-01", "-50", "P"),
    ], PAYMENTS)
    got = {r.payment_id: (r.candidates, r.claim_id, r.days_apart) for r in match_unapplied_cash(payments, claims).collect()}
    assert got == {
        "middle": (3, "10", 4), "first": (3, "10", 29), "undated": (3, "10", None), "only undated": (2, "5", None), "none": (0, None, None),
    }


def test_claims_follow_the_latest_start(spark):
    referrals = spark.createDataFrame([
        ("1", "p", "clinic", "TPN", day("2024-01-01"), day("2024-01-10")), ("2", "p", "clinic", "TPN", day("2024-02-20"), day("2024-02-10")),
        ("3", "p", "web", "TPN", None, day("2024-02-10")), ("4", "p", "web", "TPN", day("2024-02-10"), None), ("5", None, "web", "TPN", day("2024-02-10"), day("2024-02-10")),
    ], REFERRALS)
    claims = spark.createDataFrame([
        claim("a", "2024-01-20", "10", patient="p", service="2024-01-10"), claim("b", "2024-01-15", None, patient="p", service="2024-02-09"),
        claim("c", None, "7", patient="p", service="2024-02-10"), claim("before", "2024-01-15", "1", patient="p", service="2024-01-09"), claim("undated", "2024-01-15", "1", patient="p"),
        claim("other", "2024-01-15", "1", patient="q", service="2024-03-01"),
    ], CLAIMS)
    payments = spark.createDataFrame([payment("1", "a", "2024-01-02", "-1"), payment("2", "a", "2024-01-31", "4"), payment("3", "b", "2024-01-30", "2"), payment("4", "before", "2024-01-30", "2")], PAYMENTS)
    got = {r.referral_id: tuple(r)[6:] for r in referral_to_cash(referrals, claims, payments).collect()}
    assert got == {
        "1": (2, D("10.00"), D("5.00"), day("2024-01-15"), day("2024-01-30"), 9, 29),
        "2": (0, D("0.00"), D("0.00"), None, None, -10, None),
        "3": (1, D("7.00"), D("0.00"), None, None, None, None),
    }
    starts = {r.referral_month: tuple(r)[1:] for r in referral_to_start(referrals).collect()}
    assert starts == {day("2024-01-01"): (1, 1, D("100.00"), 9.0), day("2024-02-01"): (3, 2, D("66.67"), -5.0)}
