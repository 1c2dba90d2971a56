"""Cash reports: collections against expectation, postings, reconciliation, roll-forward."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS
from rcmspark.functions.dates import month_start
from rcmspark.functions.numeric import half_up_ratio, pct

SUM_TYPE = "decimal(24,2)"


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)"))


def cash_collections(claims: DataFrame, period: str = "day",
                     threshold_pct: Decimal = DEFAULTS.cash_threshold_pct, by: list[str] | None = None) -> DataFrame:
    """Cash posted per posting day or month against expected collections.

    Expected is allowed amount minus patient responsibility (NULL as 0); the
    variance percentage is rounded half-up and flagged beyond the threshold.
    Current claim versions only, so a correction moves cash between periods.
    Staged claims hold one row per claim id, so the claim count is a row count.
    ``by`` adds grouping columns such as the claim payer. Such groups can be so
    small that cash is millions of times the expected cents, so their percentage
    is wider.
    """
    if period not in ("day", "month"):
        raise ValueError("period must be 'day' or 'month'")
    key = "posting_date" if period == "day" else "posting_month"
    when = F.col("posted_date") if period == "day" else month_start("posted_date")
    agg = (
        claims.where(F.col("posted_date").isNotNull())
        .withColumn(key, when)
        .groupBy(key, *(by or []))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("paid_amount").cast(SUM_TYPE).alias("cash"),
            F.sum(_zero("allowed_amount") - _zero("patient_responsibility")).cast(SUM_TYPE).alias("expected"),
        )
    )
    with_var = agg.withColumn("variance", (F.col("cash") - F.col("expected")).cast(SUM_TYPE)).withColumn(
        "variance_pct", half_up_ratio("variance", "expected", factor=100, out_type="decimal(20,2)" if by else "decimal(10,2)")
    )
    return with_var.withColumn(
        "flagged", F.coalesce(F.abs("variance_pct") > F.lit(Decimal(str(threshold_pct))), F.lit(False))
    )


def cash_postings_daily(payments: DataFrame) -> DataFrame:
    """Posted cash per day and payer, with reversals (negative postings) apart."""
    amt = F.col("payment_amount")
    zero = F.lit(0).cast(SUM_TYPE)
    agg = (
        payments.where(F.col("posted_date").isNotNull())
        .groupBy("posted_date", "payer_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.coalesce(F.sum(F.when(amt > 0, amt)).cast(SUM_TYPE), zero).alias("gross_posted"),
            F.coalesce(F.sum(F.when(amt < 0, amt)).cast(SUM_TYPE), zero).alias("reversals"),
        )
    )
    return agg.withColumn("net_posted", (F.col("gross_posted") + F.col("reversals")).cast(SUM_TYPE))


def payment_claim_reconciliation(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims whose posted payer cash differs from the current version's paid amount.

    Both sides are reduced to one row per claim before a full outer join on
    the claim id.
    """
    posted = (
        payments.where(F.col("claim_id").isNotNull() & F.col("payer_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.sum("payment_amount").cast(SUM_TYPE).alias("posted"))
    )
    paid = claims.select(
        "claim_id", _zero("paid_amount").alias("claim_paid"), F.lit(True).alias("in_claims")
    )
    joined = posted.join(paid, "claim_id", "full_outer").select(
        "claim_id",
        F.coalesce(F.col("posted"), F.lit(0).cast(SUM_TYPE)).alias("posted"),
        "claim_paid",
        F.coalesce(F.col("in_claims"), F.lit(False)).alias("in_claims"),
    )
    out = joined.where(F.col("claim_paid").isNull() | (F.col("posted") != F.col("claim_paid")))
    return out.select(
        "claim_id", "posted", "claim_paid",
        (F.col("posted") - F.col("claim_paid")).cast(SUM_TYPE).alias("difference"),
        "in_claims",
    )


def unapplied_cash(payments: DataFrame) -> DataFrame:
    """Postings on no claim, by posting month and payment method."""
    return (
        payments.where(F.col("claim_id").isNull() & F.col("posted_date").isNotNull())
        .withColumn("posting_month", month_start("posted_date"))
        .groupBy("posting_month", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("payment_amount").cast(SUM_TYPE).alias("amount"),
        )
    )


def payer_mix_monthly(claims: DataFrame) -> DataFrame:
    """Billed amount per month and payer type, with its share of the month.

    The month total is a window over the aggregated rows (a handful per
    month), never over claims. Staged claims hold one row per claim id, so
    the claim count is a row count.
    """
    agg = (
        claims.where(F.col("billed_date").isNotNull())
        .withColumn("billing_month", month_start("billed_date"))
        .groupBy("billing_month", "payer_type")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.coalesce(F.sum("billed_amount"), F.lit(0)).cast(SUM_TYPE).alias("billed"),
        )
    )
    month_total = F.sum("billed").over(Window.partitionBy("billing_month"))
    return agg.withColumn("share_pct", pct(F.col("billed"), month_total))


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month start from ``first``'s month to ``last``'s month."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    )


def ar_rollforward_monthly(
    claims: DataFrame, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """Billed, paid and adjusted per month and the running closing balance.

    Each claim row is exploded into a billed-month event and a posted-month
    event in one pass; both are summed per month in one aggregation, months
    without activity are filled from a calendar, and the running sum runs
    over the months.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    event = "struct<month: date, billed: decimal(12,2), paid: decimal(12,2), adjusted: decimal(12,2)>"
    billed_event = F.struct(
        month_start("billed_date").alias("month"),
        _zero("billed_amount").alias("billed"),
        zero.alias("paid"),
        _zero("adjustment_amount").alias("adjusted"),
    ).cast(event)
    posted_event = F.when(
        F.col("posted_date").isNotNull(),
        F.struct(month_start("posted_date").alias("month"), zero.alias("billed"), _zero("paid_amount").alias("paid"),
                 zero.alias("adjusted")).cast(event),
    )
    lo, hi = first.replace(day=1), last.replace(day=1)
    events = (
        claims.select(F.explode(F.array(billed_event, posted_event)).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
        .where(F.col("month").between(F.lit(lo), F.lit(hi)))
    )
    per_month = events.groupBy("month").agg(
        *[F.sum(c).cast(SUM_TYPE).alias(c) for c in ("billed", "paid", "adjusted")]
    )
    filled = month_calendar(claims.sparkSession, lo, hi).join(per_month, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0).cast(SUM_TYPE)).alias(c) for c in ("billed", "paid", "adjusted")]
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn(
        "closing", F.sum(F.col("billed") - F.col("paid") - F.col("adjusted")).over(running).cast(SUM_TYPE)
    )


def collection_lag_by_payer(claims: DataFrame) -> DataFrame:
    """Days from billing to payment per payer: count, mean and exact median.

    ``median`` keeps a value-to-count map per payer; lags are bounded day
    counts, so a payer with a third of all claims still needs little memory.
    """
    lag = F.datediff("paid_date", "billed_date")
    return (
        claims.where(F.col("billed_date").isNotNull() & F.col("paid_date").isNotNull())
        .withColumn("lag", lag)
        .groupBy("payer_id")
        .agg(
            F.count(F.lit(1)).alias("paid_claims"),
            F.avg("lag").cast("double").alias("mean_lag"),
            F.median("lag").cast("double").alias("median_lag"),
        )
    )


def payer_underpayment(claims: DataFrame) -> DataFrame:
    """Paid claims whose payment falls short of the allowed amount less patient responsibility.

    Over staged claims with status PAID and an allowed amount: the shortfall
    is allowed - patient responsibility - paid (NULLs in the last two read as
    0), and a claim is underpaid when it is above 0.00. Per claim payer and
    procedure: paid claims, underpaid claims, their total shortfall and the
    underpaid share of paid claims.
    """
    paid = claims.where((F.col("claim_status_code") == "PAID") & F.col("allowed_amount").isNotNull())
    shortfall = F.col("allowed_amount") - _zero("patient_responsibility") - _zero("paid_amount")
    agg = paid.groupBy("payer_id", "procedure_code").agg(
        F.count(F.lit(1)).alias("paid_claims"),
        F.count_if(shortfall > 0).alias("underpaid_claims"),
        F.coalesce(F.sum(F.when(shortfall > 0, shortfall)), F.lit(0)).cast(SUM_TYPE).alias("total_shortfall"),
    )
    return agg.withColumn("underpaid_rate_pct", pct("underpaid_claims", "paid_claims"))
