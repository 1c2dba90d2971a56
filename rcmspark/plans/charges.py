"""Jobs over charge lines and what payers remit for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rcmspark.operators import charges as ops
from rcmspark.plans import inputs
from rcmspark.sources.sinks import write_table


def stage_charges(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Staged charge lines, one per charge id, written as table ``stage_charges``."""
    return write_table(inputs.charges(spark, data_dir), "stage_charges", root=root, scope=data_dir)


def stage_adjustments(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Adjustments of the remittance lines, one per row, written as table ``stage_adjustments``."""
    return write_table(inputs.adjustments(spark, data_dir), "stage_adjustments", root=root, scope=data_dir)


def reconcile_charge_lines(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Charges against remittances line by line.

    Postings that differ from the sum of their lines are written apart, as table
    ``payments_unlike_their_lines``.
    """
    lines = inputs.remittance_lines(spark, data_dir)
    unlike = ops.payments_unlike_their_lines(inputs.payments(spark, data_dir), lines)
    write_table(unlike, "payments_unlike_their_lines", root=root, scope=data_dir)
    return ops.reconcile_charge_lines(inputs.charges(spark, data_dir), lines)


def claim_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated ledger of every claim with a running balance."""
    return ops.claim_ledger(inputs.charges(spark, data_dir), inputs.payments(spark, data_dir), inputs.adjustments(spark, data_dir))


def services_billed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services that stand on more than one claim."""
    return ops.services_billed_twice(inputs.charges(spark, data_dir), inputs.claims(spark, data_dir), inputs.denials(spark, data_dir))
