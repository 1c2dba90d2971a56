"""Properties over generated claim versions: order-free staging and self-consistent marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rcmspark.operators import aging, receivables, staging
from tests.compare import normalise
from tests.golden import CLAIM_SCHEMA, DENIAL_SCHEMA

STATUSES = ["billed", " PAID", "paid\t", "void", "Partial", "", None, "written_off"]

# Generated rows are made up for the tests: a few claims with several versions each.
version = st.tuples(
    st.sampled_from(["C1", "C2", "C3", "C4", "C5", None]),
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2025, 2, 1))),
    st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2025, 2, 1))),
    st.one_of(st.none(), st.integers(0, 50_000)),
    st.one_of(st.none(), st.integers(0, 50_000)),
    st.sampled_from(STATUSES),
    st.one_of(st.none(), st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3))),
)


def to_rows(versions):
    rows = []
    for cid, pat, payer, billed, paid_date, amt, paid, status, upd in versions:
        cents = lambda v: None if v is None else Decimal(v) / 100
        rows.append(
            (cid, pat, payer, None, None, billed, paid_date, None, cents(amt), None, cents(paid), None, None,
             status, None, None, None, None, payer and f"Payer {payer}", "COMMERCIAL", None,
             dt.datetime(2024, 1, 1), upd)
        )
    return rows


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(version, min_size=1, max_size=25), st.integers(1, 5))
def test_staging_ignores_row_order_and_partitioning(spark, versions, parts):
    raw = spark.createDataFrame(to_rows(versions), CLAIM_SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(to_rows(versions))), CLAIM_SCHEMA).repartition(parts)
    cols = [c for c in staging.STAGED_CLAIM_COLUMNS]
    a = normalise(tuple(r) for r in staging.stage_claims(raw).select(*cols).collect())
    b = normalise(tuple(r) for r in staging.stage_claims(shuffled).select(*cols).collect())
    assert a == b
    staged = staging.stage_claims(raw)
    again = staging.latest_per_key(staged, "claim_id", staging.version_order(staging.STAGED_CLAIM_COLUMNS))
    assert normalise(tuple(r) for r in again.collect()) == normalise(tuple(r) for r in staged.collect())


@SETTINGS
@given(st.lists(version, min_size=1, max_size=25))
def test_mart_adds_up(spark, versions):
    claims = staging.stage_claims(spark.createDataFrame(to_rows(versions), CLAIM_SCHEMA))
    denials = staging.stage_denials(spark.createDataFrame([], DENIAL_SCHEMA))
    aged = aging.claims_with_aging(claims, denials, as_of=dt.date(2025, 1, 1))
    mart = receivables.ar_aging_mart(aged)
    assert receivables.reconcile_buckets(mart).first()["failure_count"] == 0
    rows = mart.collect()
    open_total = aged.where("is_open_ar").agg(F.sum("outstanding_balance")).first()[0]
    if rows:
        assert all(r["grand_total_ar"] == open_total for r in rows)
        assert sum(r["outstanding_balance"] for r in rows) == open_total
        assert sum(r["claim_count"] for r in rows) == aged.where("is_open_ar").count()
    else:
        assert open_total is None
