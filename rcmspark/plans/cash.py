"""Cash jobs over staged claims and staged payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rcmspark.config import DEFAULTS
from rcmspark.operators import cash as ops
from rcmspark.operators import collections
from rcmspark.plans import inputs
from rcmspark.sources.sinks import materialize, write_table


def stage_payments(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Staged cash postings, one per payment id, written as table ``stage_payments``."""
    return write_table(inputs.payments(spark, data_dir), "stage_payments", root=root, scope=data_dir)


def cash_collections_daily(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Daily cash against expected collections, written as a mart table."""
    mart = ops.cash_collections(inputs.claims(spark, data_dir), "day")
    return write_table(mart, "cash_collections_daily", root=root, scope=data_dir)


def cash_collections_monthly(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Monthly cash against expected collections, written as a mart table."""
    mart = ops.cash_collections(inputs.claims(spark, data_dir), "month")
    return write_table(mart, "cash_collections_monthly", root=root, scope=data_dir)


def cash_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted cash per day and payer from the payment postings."""
    return ops.cash_postings_daily(inputs.payments(spark, data_dir))


def payment_claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose posted payer cash differs from their paid amount."""
    return ops.payment_claim_reconciliation(inputs.payments(spark, data_dir), inputs.claims(spark, data_dir))


def unapplied_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unapplied postings by posting month and method."""
    return ops.unapplied_cash(inputs.payments(spark, data_dir))


def payer_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amount by month and payer type with its share of the month."""
    return ops.payer_mix_monthly(inputs.claims(spark, data_dir))


def ar_rollforward_monthly(spark: SparkSession, data_dir: str, *, first: dt.date = dt.date(2022, 1, 1),
                           last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Monthly billed, paid, adjusted and closing receivable balance."""
    return ops.ar_rollforward_monthly(inputs.claims(spark, data_dir), first, last)


def collection_lag_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing-to-payment lag per payer: count, mean, exact median."""
    return ops.collection_lag_by_payer(inputs.claims(spark, data_dir))


def cash_collections_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash posted on claims against expected collections, per claim payer."""
    return ops.cash_collections(inputs.claims(spark, data_dir), "day", by=["payer_id"])


def payer_underpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underpaid paid claims per claim payer and procedure, with the total shortfall."""
    return ops.payer_underpayment(inputs.claims(spark, data_dir))


def collection_waterfall(spark: SparkSession, data_dir: str, *, first: dt.date = dt.date(2022, 1, 1),
                         as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Cumulative collection curve of each billing month and payer type."""
    return collections.collection_waterfall(inputs.claims(spark, data_dir), inputs.payments(spark, data_dir), first, as_of)


def cash_forecast(spark: SparkSession, data_dir: str, *, first: dt.date = dt.date(2022, 1, 1),
                  as_of: dt.date = DEFAULTS.as_of, months: int = 12) -> DataFrame:
    """Cash expected from claims already billed, per month ahead and payer type."""
    curve = materialize(collection_waterfall(spark, data_dir, first=first, as_of=as_of))
    return collections.cash_forecast(curve, as_of, months)


def match_unapplied_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim that each unapplied payer posting most likely pays."""
    return collections.match_unapplied_cash(inputs.payments(spark, data_dir), inputs.claims(spark, data_dir))
