"""Data-check jobs over staged tables and marts, and approximate dashboard figures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.operators import aging, receivables
from rcmspark.operators import quality as ops
from rcmspark.operators.denials import denial_summary
from rcmspark.plans import inputs
from rcmspark.sources.sinks import materialize, write_table


class DataTestFailure(RuntimeError):
    """Raised by a strict test run when some data test fails."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _tables(spark: SparkSession, data_dir: str, as_of: dt.date, marts: dict | None = None) -> dict[str, DataFrame]:
    """Staged tables, stored once, and the marts: those given, else built from the stored tables."""
    ts = default_run_ts(as_of)
    claims = materialize(inputs.claims(spark, data_dir, ts))
    denials = materialize(inputs.denials(spark, data_dir, ts))
    aged = aging.claims_with_aging(claims, denials, as_of=as_of, run_ts=ts)
    built = {
        "ar_aging_mart": receivables.ar_aging_mart(aged, ts, claims_unique=True),
        "denial_summary_mart": denial_summary(denials, claims, as_of=as_of, run_ts=ts),
    }
    return {"stage_claims": claims, "stage_denials": denials, **built, **(marts or {})}


NOT_NULL = {
    "stage_claims": ["claim_id", "payer_id", "billed_date", "billed_amount"],
    "ar_aging_mart": ["aging_id", "payer_id", "ar_aging_bucket", "outstanding_balance"],
    "denial_summary_mart": ["denial_summary_id", "denial_month", "denial_count"],
}
UNIQUE = {
    "stage_claims": "claim_id",
    "stage_denials": "denial_id",
    "ar_aging_mart": "aging_id",
    "denial_summary_mart": "denial_summary_id",
}
ACCEPTED = [
    ("stage_denials", "denial_category", ops.ACCEPTED_DENIAL_CATEGORIES),
    ("stage_denials", "appeal_status", ops.ACCEPTED_APPEAL_STATUSES),
    ("stage_claims", "payer_type", ops.ACCEPTED_PAYER_TYPES),
]


def _not_null(t: dict[str, DataFrame]) -> DataFrame:
    return _union([ops.null_counts(t[name], name, cols) for name, cols in NOT_NULL.items()])


def _unique(t: dict[str, DataFrame]) -> DataFrame:
    return _union([ops.duplicate_keys(t[name], name, key) for name, key in UNIQUE.items()])


def _accepted(t: dict[str, DataFrame]) -> DataFrame:
    return _union([ops.unaccepted_values(t[name], name, col, vals) for name, col, vals in ACCEPTED])


def check_not_null(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """NULL counts per required column of staged claims and both marts."""
    return _not_null(_tables(spark, data_dir, as_of))


def check_unique(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Grain keys held by more than one row in staged tables and marts."""
    return _unique(_tables(spark, data_dir, as_of))


def check_accepted_values(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Status and category values outside their accepted lists, with counts."""
    return _accepted(_tables(spark, data_dir, as_of))


def data_tests(t: dict[str, DataFrame]) -> DataFrame:
    """One row per data test: name, failures and whether it passed."""
    not_null = _not_null(t).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("test_name"),
        F.col("null_count").alias("failures"),
    )
    unique_names = [(f"unique:{n}.{k}", n) for n, k in UNIQUE.items()]
    dup = _unique(t).groupBy("table_name").agg(F.count(F.lit(1)).alias("failures"))
    unique = (
        t["stage_claims"].sparkSession.createDataFrame(unique_names, "test_name string, table_name string")
        .join(dup, "table_name", "left")
        .select("test_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
    )
    accepted_names = [(f"accepted_values:{n}.{c}", n, c) for n, c, _ in ACCEPTED]
    bad = _accepted(t).groupBy("table_name", "column_name").agg(F.sum("occurrences").alias("failures"))
    accepted = (
        t["stage_claims"].sparkSession.createDataFrame(
            accepted_names, "test_name string, table_name string, column_name string"
        )
        .join(bad, ["table_name", "column_name"], "left")
        .select("test_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
    )
    reconcile = receivables.reconcile_buckets(t["ar_aging_mart"]).select(
        F.lit("reconcile_ar_buckets").alias("test_name"), F.col("failure_count").alias("failures")
    )
    rows = _union([not_null, unique, accepted, reconcile])
    return rows.withColumn("passed", F.col("failures") == 0)


def mart_data_tests(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                    root: str | None = None, strict: bool = False,
                    marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run not-null, unique, accepted-values and reconciliation tests on the marts.

    Builds the marts unless written ones are passed, writes the results as
    table ``mart_data_tests`` and returns it. With ``strict`` the run fails
    with :class:`DataTestFailure` when any test fails.
    """
    tables = _tables(spark, data_dir, as_of, marts)
    stored = {name: materialize(tables[name]) for name in ("ar_aging_mart", "denial_summary_mart")}
    results = write_table(data_tests({**tables, **stored}), "mart_data_tests", root=root, scope=data_dir)
    if strict:
        failed = results.where(~F.col("passed")).count()
        if failed:
            raise DataTestFailure(f"{failed} data tests failed")
    return results


def payer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer ids with more than one staged name or type spelling."""
    return ops.payer_name_variants(inputs.claims(spark, data_dir))


def surrogate_key_collisions(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Mart rows sharing a surrogate key because grouping is finer than the grain."""
    t = _tables(spark, data_dir, as_of)
    ar = ops.key_collisions(t["ar_aging_mart"], "ar_aging_mart", "aging_id", ["payer_name"])
    dn = ops.key_collisions(t["denial_summary_mart"], "denial_summary_mart", "denial_summary_id",
                            ["payer_name", "denial_reason_description"])
    return ar.unionByName(dn)


def approx_distinct_patients_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients billed per month and payer."""
    return ops.approx_distinct_patients(inputs.claims(spark, data_dir))


def approx_days_outstanding_quantiles(spark: SparkSession, data_dir: str, *,
                                      as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Approximate median and 90th percentile of open-AR days per payer."""
    return ops.approx_days_quantiles(inputs.aged_claims(spark, data_dir, as_of=as_of))


def approx_top_denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent denial reason codes per month."""
    return ops.top_denial_reasons(inputs.denials(spark, data_dir))
