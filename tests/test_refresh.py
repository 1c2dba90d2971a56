"""The nightly run reports what it wrote, and a rerun writes identical tables."""

from __future__ import annotations

import tempfile

from rcmspark.plans import refresh
from rcmspark.sources.sinks import table_location
from tests.compare import normalise

NAMES = ["stage_claims", "stage_denials", "stage_patients", "ar_aging_mart", "denial_summary_mart", "mart_data_tests"]


def snapshot(spark, root, data_dir):
    scope = f"{data_dir.rstrip('/')}#nightly"
    return {n: normalise(tuple(r) for r in spark.read.parquet(table_location(spark, n, root, scope)).collect())
            for n in NAMES}


def test_refresh_is_idempotent(spark, small_dir):
    root = tempfile.mkdtemp(prefix="nightly-")
    first = {r["object_name"]: (r["row_count"], r["tests_failed"])
             for r in refresh.refresh_revenue_cycle(spark, small_dir, root=root).collect()}
    before = snapshot(spark, root, small_dir)
    second = {r["object_name"]: (r["row_count"], r["tests_failed"])
              for r in refresh.refresh_revenue_cycle(spark, small_dir, root=root).collect()}
    assert first == second
    assert before == snapshot(spark, root, small_dir)
    assert set(first) == set(NAMES[:5])
    assert first["stage_claims"][0] == sum(before["stage_claims"].values())
