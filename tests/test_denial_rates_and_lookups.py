"""Denial rates, reference-list lookups and clinical days, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from rcmspark.operators import clinical, denials, lookups


def day(month: int, d: int) -> dt.date:
    return dt.date(2024, month, d)


def test_denial_rates(spark):
    claims = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "A"), ("4", "B"), ("5", None)], "claim_id string, payer_id string")
    events = spark.createDataFrame([("1", "CO-1"), ("1", "CO-1"), ("1", "CO-2"), ("2", "CO-1"), ("5", None), ("99", "CO-9"), (None, "CO-1")], "claim_id string, denial_reason_code string")
    rates = {r.payer_id: tuple(r)[1:] for r in denials.denial_rate_by(claims, events, "payer_id").collect()}
    assert rates == {"A": (3, 2, D("66.67")), "B": (1, 0, D("0.00")), None: (1, 1, D("100.00"))}
    reasons = {r.denial_reason_code: tuple(r)[1:] for r in denials.denial_rate_by_reason(claims, events).collect()}
    assert reasons == {"CO-1": (2, D("40.00")), "CO-2": (1, D("20.00")), None: (1, D("20.00"))}


def test_lookups_flag_unknown_codes(spark):
    events = spark.createDataFrame([("d1", "CO-1"), ("d2", "CO-1\t"), ("d3", None)], "denial_id string, denial_reason_code string")
    listed = spark.createDataFrame([("CO-1", "late", "ADMINISTRATIVE", "CO")], "reason_code string, description string, denial_category string, group_code string")
    got = {tuple(r) for r in lookups.attach_denial_reason_lookup(events, listed).collect()}
    assert got == {("d1", "CO-1", "late", "ADMINISTRATIVE", True), ("d2", "CO-1\t", None, None, False), ("d3", None, None, None, False)}
    claims = spark.createDataFrame([("1", "e11.9"), ("2", "X-"), ("3", "Z99")], "claim_id string, primary_diagnosis_code string")
    codes = spark.createDataFrame([("E11.9", "diabetes", "IV")], "icd10_code string, description string, chapter string")
    found = {tuple(r) for r in lookups.attach_diagnosis_lookup(claims, codes).collect()}
    assert found == {("1", "E11.9", "diabetes", "IV", True), ("2", None, None, None, False), ("3", "Z99", None, None, False)}


EPISODES = [
    ("1", "p", "TPN", day(1, 1), day(1, 10)), ("2", "p", "TPN", day(1, 8), day(1, 12)), ("3", "p", "TPN", day(2, 5), day(2, 1)), ("4", "p", None, day(3, 1), day(3, 1)),
    ("5", "q", "IVIG", day(12, 30), None), ("6", "q", "TPN", day(5, 9), day(5, 1)), ("7", None, "TPN", day(5, 1), day(5, 2)),
]


@pytest.fixture(scope="module")
def therapies(spark):
    return spark.createDataFrame(EPISODES, "therapy_id string, patient_id string, therapy_type string, start_date date, end_date date")


def test_therapy_days(therapies):
    got = {(r.patient_id, r.therapy_type): tuple(r)[2:] for r in clinical.therapy_days(clinical.episodes(therapies)).collect()}
    assert got == {
        ("p", "TPN"): (3, 12, day(1, 1), day(1, 12)), ("p", None): (1, 1, day(3, 1), day(3, 1)),
        ("q", "IVIG"): (1, 3, day(12, 30), dt.date(2025, 1, 1)), ("q", "TPN"): (1, 0, day(5, 9), None),
    }


def test_billed_days_against_covered_days(spark, therapies):
    bills = [
        ("1", day(1, 3), day(1, 6), 4, "10"), ("1", day(1, 5), day(1, 7), None, "12"), ("1", day(1, 9), day(1, 14), 6, None), ("1", day(1, 7), day(1, 5), 9, "11"), ("1", day(1, 7), None, 1, "13"),
        ("5", day(12, 28), dt.date(2025, 3, 1), 2, "5"), ("6", day(5, 1), day(5, 2), 2, "5"), (None, day(5, 1), day(5, 2), 2, "5"),
    ]
    rows = spark.createDataFrame([(t, a, b, n, r and D(r)) for t, a, b, n, r in bills], "therapy_id string, from_date date, to_date date, units bigint, daily_rate decimal(12,2)")
    got = {r.therapy_id: tuple(r)[2:] for r in clinical.therapy_billing_gaps(clinical.episodes(therapies), rows).collect()}
    assert got == {
        "1": (10, 3, 4, 2, 20, D("39.00")), "2": (5, 5, 0, 0, 0, None), "4": (1, 1, 0, 0, 0, None), "5": (2, 0, 2, 0, 2, D("0.00")),
    }


def test_persistence(spark):
    rows = [("TPN", day(1, 1), day(1, 2))] * 2 + [("TPN", day(1, 1), day(1, 5)), ("TPN", day(12, 30), None), ("TPN", day(12, 30), dt.date(2025, 2, 1)), ("TPN", day(1, 2), day(1, 1)), ("X", day(1, 1), None)]
    got = clinical.therapy_persistence(spark.createDataFrame(rows, "therapy_type string, start_date date, end_date date")).orderBy("days").collect()
    assert [(r.therapy_type, r.days, r.at_risk, r.ended, round(r.share_remaining, 12)) for r in got] == [("TPN", 2, 5, 2, 0.6), ("TPN", 5, 1, 1, 0.0)]


def test_therapies_are_read_once(therapies, tmp_path):
    path = str(tmp_path / "therapies")
    therapies.write.parquet(path)
    eps = clinical.episodes(therapies.sparkSession.read.parquet(path))
    for report in (clinical.therapy_days(eps), clinical.merged_therapy_spells(eps), clinical.patient_census_daily(eps, day(1, 1), day(2, 1))):
        assert report._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
