"""Approximate dashboard jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rcmspark.plans import inputs, quality


@pytest.fixture(scope="module", params=["small_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_patients(spark, folder):
    got = {(r["billing_month"], r["payer_id"]): r["approx_patients"]
           for r in quality.approx_distinct_patients_by_payer(spark, folder).collect()}
    claims = inputs.claims(spark, folder).where("billed_date is not null and patient_id is not null")
    exact = {(r["m"], r["payer_id"]): r["n"] for r in claims.groupBy(
        F.trunc("billed_date", "month").alias("m"), "payer_id").agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else max(0.05 * n, 2)
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def test_approx_days_quantiles(spark, folder):
    got = {r["payer_id"]: r for r in quality.approx_days_outstanding_quantiles(spark, folder).collect()}
    aged = inputs.aged_claims(spark, folder).where("is_open_ar and days_outstanding is not null")
    values = {}
    for r in aged.select("payer_id", "days_outstanding").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for payer, days in values.items():
        days.sort()
        n = len(days)
        tol = max(1, int(0.01 * n))
        assert got[payer]["open_claims"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = got[payer][col]
            lo = sum(1 for x in days if x < v) + 1
            hi = sum(1 for x in days if x <= v)
            target = q * n
            assert lo - tol <= target <= hi + tol, (payer, q, v, lo, hi, n)


def test_top_denial_reasons(spark, folder):
    got = {(r["denial_month"], r["denial_reason_code"]): r["approx_count"]
           for r in quality.approx_top_denial_reasons(spark, folder).collect()}
    den = inputs.denials(spark, folder).where("denial_date is not null and denial_reason_code is not null")
    counts = {}
    totals = {}
    for r in den.groupBy(F.trunc("denial_date", "month").alias("m"), "denial_reason_code").count().collect():
        counts[(r[0], r[1])] = r[2]
        totals[r[0]] = totals.get(r[0], 0) + r[2]
    for (m, code), c in counts.items():
        share = c / totals[m]
        if share >= 0.05:
            assert (m, code) in got
        if share < 0.04:
            assert (m, code) not in got
    for (m, code), c in got.items():
        assert abs(c - counts[(m, code)]) <= 0.01 * totals[m]
