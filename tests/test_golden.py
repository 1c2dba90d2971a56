"""The hand-worked case through staging, aging and both marts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rcmspark.operators import aging, denials, receivables, staging
from tests import golden

D = Decimal


@pytest.fixture(scope="module")
def staged(spark):
    raw_claims, raw_denials, raw_patients = golden.frames(spark)
    return (
        staging.stage_claims(raw_claims),
        staging.stage_denials(raw_denials),
        staging.stage_patients(raw_patients),
    )


@pytest.fixture(scope="module")
def aged(staged):
    claims, dens, pats = staged
    return aging.claims_with_aging(claims, dens, pats, as_of=golden.AS_OF)


def test_staging_counts(staged):
    claims, dens, _ = staged
    assert claims.count() == 15
    assert dens.count() == 7


def test_latest_version_wins(staged):
    c1 = staged[0].where("claim_id = 'C1'").collect()
    assert len(c1) == 1 and c1[0]["billed_amount"] == D("100.00")
    assert c1[0]["claim_status_code"] == "BILLED"


def test_claims_with_aging(aged):
    rows = {r["claim_id"]: r for r in aged.collect()}
    expected = {
        "C1": ("100.00", 30, "0-30", 1, True, True),
        "C2": ("150.00", 31, "31-60", 1, False, True),
        "C3": ("250.00", 60, "31-60", 2, True, True),
        "C4": ("400.00", 61, "61-90", 1, True, True),
        "C5": ("500.00", 90, "61-90", 1, False, True),
        "C6": ("600.00", 91, "90+", 0, False, True),
        "C7": ("70.00", -1, "90+", 0, False, True),
        "C8": ("30.00", None, "90+", 0, False, True),
        "C9": ("100.00", 10, "0-30", 0, False, True),
        "C12": ("20.00", 9, "0-30", 0, False, False),
        "C13": ("100.00", 0, "0-30", 0, False, False),
        "C14": ("100.00", 29, "0-30", 0, False, False),
        "C15": ("100.00", 29, "0-30", 0, False, False),
    }
    assert set(rows) == set(expected)
    for cid, (bal, days, bucket, n, open_denial, open_ar) in expected.items():
        r = rows[cid]
        got = (r["outstanding_balance"], r["days_outstanding"], r["ar_aging_bucket"], r["total_denials"],
               r["has_open_denial"], r["is_open_ar"])
        assert got == (D(bal), days, bucket, n, open_denial, open_ar), cid
    assert rows["C7"]["patient_name"] is None
    assert rows["C1"]["patient_name"] == "Patient P1"
    assert rows["C6"]["has_been_denied"] is False


def test_ar_aging_mart(aged):
    mart = receivables.ar_aging_mart(aged)
    rows = {(r["payer_id"], r["ar_aging_bucket"]): r for r in mart.collect()}
    expected = {
        ("A", "0-30"): (2, 2, "200.00", "100.00", "250.00", "1000.00", "20.00", "9.09", 1, "100.00", "50.00"),
        ("A", "31-60"): (2, 2, "400.00", "200.00", "500.00", "1000.00", "40.00", "18.18", 1, "250.00", "50.00"),
        ("A", "61-90"): (1, 1, "400.00", "400.00", "400.00", "1000.00", "40.00", "18.18", 1, "400.00", "100.00"),
        ("B", "61-90"): (1, 1, "500.00", "500.00", "500.00", "1200.00", "41.67", "22.73", 0, "0.00", "0.00"),
        ("B", "90+"): (3, 2, "700.00", "233.33", "700.00", "1200.00", "58.33", "31.82", 0, "0.00", "0.00"),
    }
    assert set(rows) == set(expected)
    for key, exp in expected.items():
        r = rows[key]
        got = (r["claim_count"], r["patient_count"], r["outstanding_balance"], r["avg_balance_per_claim"],
               r["total_billed"], r["payer_total_ar"], r["pct_of_payer_ar"], r["pct_of_total_ar"],
               r["claims_with_open_denial"], r["balance_with_open_denial"], r["open_denial_rate_pct"])
        want = tuple(D(x) if isinstance(x, str) else x for x in exp)
        assert got == want, key
        assert r["grand_total_ar"] == D("2200.00")
    assert receivables.reconcile_buckets(mart).first()["failure_count"] == 0


def test_denial_summary(staged):
    claims, dens, _ = staged
    mart = denials.denial_summary(dens, claims, as_of=golden.AS_OF)
    rows = {(str(r["denial_month"]), r["payer_id"], r["denial_reason_code"]): r for r in mart.collect()}
    expected = {
        ("2024-04-01", "A", "CO-16"): (2, 1, 1, "150.00", "75", "75.00", 1, 1, "50.00", "50.00", "10", "150.00"),
        ("2024-04-01", "A", "CO-50"): (1, 1, 1, "80.00", "80", "0.00", 0, 0, "0.00", "0.00", "30", "230.00"),
        ("2024-07-01", "A", "CO-16"): (1, 1, 1, "10.00", "10", None, 0, 1, "0.00", None, None, "240.00"),
        ("2024-06-01", "B", "CO-16"): (1, 1, 1, "500.00", "500", None, 0, 0, "0.00", None, None, "500.00"),
        ("2024-06-01", None, "CO-16"): (1, 1, 1, "40.00", "40", None, 0, 1, "0.00", None, None, "40.00"),
    }
    assert set(rows) == set(expected)
    for key, exp in expected.items():
        r = rows[key]
        got = (r["denial_count"], r["affected_claims"], r["affected_patients"], r["total_denied_amount"],
               r["avg_denied_amount"], r["total_recovered_amount"], r["recovered_count"], r["open_count"],
               r["recovery_rate_pct"], r["recovery_dollar_rate_pct"], r["avg_days_to_resolve"],
               r["cumulative_denied_by_payer"])
        want = tuple(D(x) if isinstance(x, str) else x for x in exp)
        assert got == want, key


def test_ar_aging_wide(aged):
    rows = {r["payer_name"]: r for r in receivables.ar_aging_wide(aged).collect()}
    alpha, beta = rows["Alpha"], rows["Beta"]
    assert [alpha[c] for c in ("bucket_0_30", "bucket_31_60", "bucket_61_90", "bucket_90_plus", "total_ar")] == [
        D("220.00"), D("400.00"), D("400.00"), D("0.00"), D("1020.00")]
    assert [beta[c] for c in ("bucket_0_30", "bucket_31_60", "bucket_61_90", "bucket_90_plus", "total_ar")] == [
        D("300.00"), D("0.00"), D("500.00"), D("600.00"), D("1500.00")]
