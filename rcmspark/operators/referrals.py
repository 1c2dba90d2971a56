"""Referral intake: time to start, conversion by source, backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.functions.dates import month_start
from rcmspark.functions.numeric import pct


def _days_to_start():
    return F.datediff("start_date", "referral_date")


def referral_to_start(referrals: DataFrame) -> DataFrame:
    """Per referral month: referrals, starts, start rate and mean days to start."""
    return (
        referrals.where(F.col("referral_date").isNotNull())
        .withColumn("referral_month", month_start("referral_date"))
        .groupBy("referral_month")
        .agg(
            F.count(F.lit(1)).alias("referrals"),
            F.count("start_date").alias("starts"),
            F.avg(_days_to_start()).cast("double").alias("avg_days_to_start"),
        )
        .select("referral_month", "referrals", "starts", pct("starts", "referrals").alias("start_rate_pct"),
                "avg_days_to_start")
    )


def referral_conversion_by_source(referrals: DataFrame) -> DataFrame:
    """Per referral source: referrals, starts, start rate and exact median days to start."""
    days = F.when(F.col("start_date").isNotNull() & F.col("referral_date").isNotNull(), _days_to_start())
    return (
        referrals.groupBy("referral_source")
        .agg(
            F.count(F.lit(1)).alias("referrals"),
            F.count("start_date").alias("starts"),
            F.median(days).cast("double").alias("median_days_to_start"),
        )
        .select("referral_source", "referrals", "starts", pct("starts", "referrals").alias("start_rate_pct"),
                "median_days_to_start")
    )


def referral_backlog(referrals: DataFrame, as_of: dt.date) -> DataFrame:
    """Pending referrals not yet started by the as-of date, by type and whole weeks waited."""
    waiting = referrals.where(
        (F.col("referral_date") <= F.lit(as_of))
        & F.col("start_date").isNull()
        & (F.col("referral_status") == "PENDING")
    )
    weeks = F.floor(F.datediff(F.lit(as_of), F.col("referral_date")) / 7).cast("int")
    return waiting.withColumn("weeks_waiting", weeks).groupBy("therapy_type", "weeks_waiting").agg(
        F.count(F.lit(1)).alias("referrals")
    )


def referral_to_cash(referrals: DataFrame, claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Claims, billed amount and cash of each started referral, and the days until the patient started and paid.

    A claim belongs to its patient's latest start on or before the service date
    (of several referrals starting that day, the one with the largest id). Claims
    are first added up per patient and service date; starts and those days are
    then read in order, so the rows sorted per patient are bounded by the days in
    the data, and no claim is compared with every referral of its patient.
    """
    started = referrals.where(F.col("patient_id").isNotNull() & F.col("start_date").isNotNull())
    paid = payments.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.sum("payment_amount").alias("cash"), F.min(F.when(F.col("payment_amount") > 0, F.col("posted_date"))).alias("first_cash_date")
    )
    figures = {"claims": F.sum, "billed": F.sum, "cash": F.sum, "first_billed_date": F.min, "first_cash_date": F.min}
    per_day = (
        claims.where(F.col("patient_id").isNotNull() & F.col("service_date").isNotNull())
        .select("claim_id", "patient_id", F.col("service_date").alias("day"), F.col("billed_amount").alias("billed"), F.col("billed_date").alias("first_billed_date"))
        .join(paid, "claim_id", "left")
        .withColumn("claims", F.lit(1))
        .groupBy("patient_id", "day").agg(*[f(c).alias(c) for c, f in figures.items()])
    )
    starts = started.groupBy("patient_id", F.col("start_date").alias("day")).agg(F.max("referral_id").alias("started"))
    w = Window.partitionBy("patient_id").orderBy("day", F.col("started").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = starts.unionByName(per_day, allowMissingColumns=True).withColumn("referral_id", F.last("started", ignorenulls=True).over(w))
    totals = placed.where(F.col("referral_id").isNotNull()).groupBy("referral_id").agg(*[f(c).alias(c) for c, f in figures.items()])
    zero = F.lit(0).cast("decimal(24,2)")
    return started.join(totals, "referral_id", "left").select(
        "referral_id", "patient_id", "referral_source", "therapy_type", "referral_date", "start_date",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.col("billed").cast("decimal(24,2)"), zero).alias("billed"),
        F.coalesce(F.col("cash").cast("decimal(24,2)"), zero).alias("cash"),
        "first_billed_date", "first_cash_date",
        F.datediff("start_date", "referral_date").alias("days_to_start"),
        F.datediff("first_cash_date", "referral_date").alias("days_to_cash"),
    )
