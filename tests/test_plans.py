"""Physical plans: no Python in the hot path, single-task steps only on aggregated rows, pushdown."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rcmspark.operators import staging
from rcmspark.plans.catalog import JOBS
from rcmspark.plans.denials import build_denial_summary_mart
from rcmspark.sources.readers import read_table

# Jobs that write, stream or train are checked elsewhere; these build plain lazy plans.
SKIP = {
    "stream_stage_claims", "stream_cash_postings", "stream_denial_summary", "denial_risk_score",
    "appeal_success_score", "refresh_revenue_cycle", "publish_staging", "upsert_staged_claims",
    "mart_data_tests", "ar_aging_mart", "denial_summary_mart", "cash_collections_daily",
    "cash_collections_monthly", "stage_payments", "stage_referrals", "stage_therapies", "quarantine_bad_claims",
    "ar_worklist", "appeal_worklist",
}
LAZY = sorted(set(JOBS) - SKIP)


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def single_partition_inputs(text: str) -> list[list[str]]:
    """For each single-partition exchange, the operator lines of the stage feeding it."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :|+-"))
        stage = []
        for below in lines[i + 1:]:
            d = len(below) - len(below.lstrip(" :|+-"))
            if d <= depth:
                break
            stage.append(below)
            if re.search(r"\bExchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", below) or (
                "Scan" in below
            ):
                break
        out.append(stage)
    return out


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, small_dir, name):
    text = plan_of(JOBS[name](spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)
    for stage in single_partition_inputs(text):
        assert any("Aggregate" in line for line in stage), "\n".join(stage)


def test_lookback_reaches_the_scan(spark, small_dir):
    text = plan_of(build_denial_summary_mart(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(denial_date,2024-10-03\)", text)


def test_scan_reads_only_used_columns(spark, small_dir):
    text = plan_of(staging.quarantine_claims(read_table(spark, small_dir, "raw_claims")))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    assert {c.split("#")[0] for c in columns.split(",")} == {
        "claim_id", "patient_id", "payer_id", "billed_date", "billed_amount", "updated_at"
    }
