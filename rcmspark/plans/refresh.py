"""The nightly whole run, and publishing staged tables for SQL users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.operators import aging, denials, receivables
from rcmspark.plans import cash, clinical, inputs, referrals
from rcmspark.plans import denials as denial_plans
from rcmspark.plans import receivables as receivable_plans
from rcmspark.plans.quality import data_tests
from rcmspark.sources.sinks import attach_schema, publish_in_schema, write_table

# Finished marts by the schema that reporting tools find them in.
MARTS = {
    "mart_rcm": {
        "ar_aging_mart": receivable_plans.ar_aging_mart,
        "denial_summary_mart": denial_plans.denial_summary_mart,
        "cash_collections_daily": cash.cash_collections_daily,
    },
    "mart_clinical": {
        "patient_census_daily": clinical.patient_census_daily,
        "referral_to_start": referrals.referral_to_start,
    },
}


def _stage_all(spark: SparkSession, data_dir: str, ts: dt.datetime, root: str | None,
               scope: str) -> dict[str, DataFrame]:
    """Write the staged claims, denials and patients and return them as read back."""
    return {
        "stage_claims": write_table(inputs.claims(spark, data_dir, ts), "stage_claims", root=root, scope=scope),
        "stage_denials": write_table(inputs.denials(spark, data_dir, ts), "stage_denials", root=root, scope=scope),
        "stage_patients": write_table(inputs.patients(spark, data_dir), "stage_patients", root=root, scope=scope),
    }


def publish_staging(spark: SparkSession, data_dir: str, *, root: str | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Publish staged claims, denials and patients as tables and views; report their sizes."""
    scope = f"{data_dir.rstrip('/')}#published"
    staged = _stage_all(spark, data_dir, run_ts or default_run_ts(), root, scope)
    rows = [(name, df.count(), len(df.columns)) for name, df in staged.items()]
    return spark.createDataFrame(rows, "object_name string, row_count bigint, column_count int")


def refresh_revenue_cycle(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                          run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Stage all billing sources, rebuild both marts, run the data tests, report what was written.

    The marts read the staged tables as written, so claims are deduplicated
    once for both marts and each mart's plan starts from storage. No step
    writes a table that it reads, and with the same inputs and parameters a
    rerun writes identical tables.
    """
    ts = run_ts or default_run_ts(as_of)
    scope = f"{data_dir.rstrip('/')}#nightly"
    staged = _stage_all(spark, data_dir, ts, root, scope)
    # The AR mart reads no patient column, so the aging leaves the patient join out.
    aged = aging.claims_with_aging(staged["stage_claims"], staged["stage_denials"], as_of=as_of, run_ts=ts)
    ar_mart = write_table(receivables.ar_aging_mart(aged, ts, claims_unique=True), "ar_aging_mart", root=root,
                          scope=scope)
    denial_mart = write_table(
        denials.denial_summary(staged["stage_denials"], staged["stage_claims"], as_of=as_of, run_ts=ts),
        "denial_summary_mart",
        root=root,
        scope=scope,
    )
    tables = {**staged, "ar_aging_mart": ar_mart, "denial_summary_mart": denial_mart}
    tests = write_table(data_tests(tables), "mart_data_tests", root=root, scope=scope)
    failed = tests.where(~F.col("passed")).count()
    rows = [(name, tables[name].count(), failed) for name in
            ("stage_claims", "stage_denials", "stage_patients", "ar_aging_mart", "denial_summary_mart")]
    return spark.createDataFrame(rows, "object_name string, row_count bigint, tests_failed bigint")


def publish_marts(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Build every mart and publish it as a lasting table in its schema; report the rows stored.

    A rerun replaces each table in full.
    """
    rows = [
        (schema, name, publish_in_schema(job(spark, data_dir), schema, name, root=root).count())
        for schema, jobs in MARTS.items() for name, job in jobs.items()
    ]
    return spark.createDataFrame(rows, "schema_name string, table_name string, row_count bigint")


def attach_marts(spark: SparkSession, *, root: str | None = None) -> None:
    """Make the published marts known to a session whose catalog doesn't last."""
    for schema, jobs in MARTS.items():
        attach_schema(spark, schema, list(jobs), root=root)
