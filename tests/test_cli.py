"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

import pytest

from rcmspark.__main__ import main
from rcmspark.plans.catalog import JOBS


def test_list(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_run_and_write(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_payers")
    assert main(["top_payers_open_ar", small_dir, "--out", out, "--as-of", "2025-01-01"]) == 0
    written = spark.read.parquet(out)
    assert written.count() == 10
    assert written.columns == ["rank", "payer_id", "open_ar", "claim_count", "pct_of_total"]


def test_run_and_save_as_table(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS reports")
    for _ in range(2):  # a rerun replaces the table
        assert main(["top_payers_open_ar", small_dir, "--table", "reports.top_payers"]) == 0
    assert spark.table("reports.top_payers").count() == 10


def test_parameters_reach_the_mart(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    for name, extra in (("a", []), ("b", ["--bounds", "10,20,40"]), ("c", ["--min-balance", "5000"])):
        assert main(["ar_aging_mart", small_dir, "--out", f"{out}/{name}", "--as-of", "2025-01-01", *extra]) == 0
    a, b, c = (spark.read.parquet(f"{out}/{name}") for name in "abc")
    assert {r[0] for r in b.select("ar_aging_bucket").distinct().collect()} <= {"0-10", "11-20", "21-40", "40+"}
    total = "cast(sum(outstanding_balance) as double)"
    assert a.selectExpr(total).first()[0] == b.selectExpr(total).first()[0] > c.selectExpr(total).first()[0]


def test_parameters_that_a_job_ignores_are_refused(small_dir):
    with pytest.raises(SystemExit):
        main(["denial_rate_by_payer", small_dir, "--as-of", "2025-01-01"])
