"""Charge lines against what payers remit for them: reconciliation, ledgers and double billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(24,2)"


def _or_zero(value: Column) -> Column:
    return F.coalesce(value.cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))


def reconcile_charge_lines(charges: DataFrame, remittance_lines: DataFrame) -> DataFrame:
    """Charged, paid, adjusted and open amount of every charge line found on either side, with its status.

    Remittance lines carry their adjustments as a list, which is added up within
    the row, so each side comes down to one row per charge before a full join.
    """
    adjusted = F.aggregate("adjustments", F.lit(0).cast(SUM_TYPE), lambda total, x: (total + F.coalesce(x["amount"], F.lit(0))).cast(SUM_TYPE))
    remitted = (
        remittance_lines.where(F.col("charge_id").isNotNull())
        .groupBy("charge_id")
        .agg(_or_zero(F.sum("paid_amount")).alias("paid"), _or_zero(F.sum(adjusted)).alias("adjusted"), F.lit(True).alias("remitted"))
    )
    billed = charges.select("charge_id", "claim_id", F.col("charge_amount").alias("charged"), F.lit(True).alias("known"))
    both = billed.join(remitted, "charge_id", "full_outer").select(
        "charge_id", "claim_id", "charged", *[_or_zero(F.col(c)).alias(c) for c in ("paid", "adjusted")], "known", "remitted"
    )
    open_amount = (F.col("charged") - F.col("paid") - F.col("adjusted")).cast(SUM_TYPE)
    status = (
        F.when(F.col("known").isNull(), "UNKNOWN_CHARGE").when(F.col("remitted").isNull(), "NO_REMITTANCE")
        .when(F.col("charged").isNull(), "UNPRICED").when(open_amount == 0, "SETTLED").when(open_amount > 0, "SHORT").otherwise("OVER")
    )
    return both.select("charge_id", "claim_id", "charged", "paid", "adjusted", open_amount.alias("open_amount"), status.alias("line_status"))


def payments_unlike_their_lines(payments: DataFrame, remittance_lines: DataFrame) -> DataFrame:
    """Postings whose remittance lines don't add up to the posted amount, with that sum as ``lines_amount``."""
    lines = remittance_lines.groupBy("payment_id").agg(_or_zero(F.sum("paid_amount")).alias("lines_amount"))
    return payments.join(lines, "payment_id").where(~F.col("lines_amount").eqNullSafe(F.col("payment_amount")))


def services_billed_twice(charges: DataFrame, claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Services (patient, procedure and day) that stand on more than one claim, a row for each claim.

    Lines are added up per claim and service first. The windows then hold one row
    per claim of a service.
    """
    service = ["patient_id", "procedure_code", "service_date"]
    live = claims.where(F.col("patient_id").isNotNull() & ~F.coalesce(F.col("claim_status_code") == "VOID", F.lit(False)))
    per_claim = (
        charges.where("claim_id is not null and procedure_code is not null and service_date is not null")
        .groupBy("claim_id", "procedure_code", "service_date")
        .agg(F.count(F.lit(1)).alias("lines"), _or_zero(F.sum("charge_amount")).alias("charged"))
        .join(live.select("claim_id", "patient_id", "billed_date"), "claim_id")
    )
    group = Window.partitionBy(*service)
    first = F.row_number().over(group.orderBy(F.asc_nulls_last("billed_date"), "claim_id")) == 1
    repeated = per_claim.select(*service, "claim_id", F.count(F.lit(1)).over(group).alias("claims"), "lines", "charged", first.alias("is_first")).where("claims > 1")
    denied = denials.where("denial_category = 'DUPLICATE' and claim_id is not null").select("claim_id", F.lit(True).alias("denied")).distinct()
    return repeated.join(denied, "claim_id", "left").select(
        *service, "claim_id", "claims", "lines", "charged", "is_first", F.coalesce("denied", F.lit(False)).alias("denied_as_duplicate")
    )


def claim_ledger(charges: DataFrame, payments: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Charges, payments and adjustments of each claim in order of date, with the balance after each.

    Adjustments that leave the amount with the patient (group PR) are not entries.
    An adjustment belongs to the claim of its charge or else of its payment.
    """
    entry = ["claim_id", "entry_type", "source_id", "position", "entry_date", "amount"]

    def entries(rows: DataFrame, kind: str, source: str, date: str, amount, position=None) -> DataFrame:
        return rows.select("claim_id", F.lit(kind).alias("entry_type"), F.col(source).alias("source_id"), (position if position is not None else F.lit(0)).alias("position"), F.col(date).alias("entry_date"), F.coalesce(amount, F.lit(0)).cast("decimal(12,2)").alias("amount"))

    of_charge = charges.select("charge_id", F.col("claim_id").alias("charge_claim"))
    of_payment = payments.select("payment_id", F.col("claim_id").alias("payment_claim"), "posted_date")
    reduced = (
        adjustments.where(~F.coalesce(F.startswith("reason_code", F.lit("PR-")), F.lit(False)))
        .join(of_payment, "payment_id", "left").join(of_charge, "charge_id", "left")
        .withColumn("claim_id", F.coalesce("charge_claim", "payment_claim"))
    )
    ledger = (
        entries(charges, "CHARGE", "charge_id", "service_date", F.col("charge_amount"))
        .unionByName(entries(payments, "PAYMENT", "payment_id", "posted_date", -F.col("payment_amount")))
        .unionByName(entries(reduced, "ADJUSTMENT", "remittance_line_id", "posted_date", -F.col("amount"), F.col("position")))
        .where(F.col("claim_id").isNotNull())
    )
    rank = F.when(F.col("entry_type") == "CHARGE", 1).when(F.col("entry_type") == "PAYMENT", 2).otherwise(3)
    so_far = Window.partitionBy("claim_id").orderBy(F.asc_nulls_last("entry_date"), rank, "source_id", "position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ledger.select(*entry, F.sum("amount").over(so_far).cast(SUM_TYPE).alias("balance"))
