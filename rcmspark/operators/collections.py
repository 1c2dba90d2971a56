"""How billing turns into cash: collection curves, forecasts, and claims that unapplied cash pays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS
from rcmspark.functions.dates import month_start
from rcmspark.functions.numeric import half_up_ratio

SUM_TYPE = "decimal(24,2)"


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def collection_waterfall(claims: DataFrame, payments: DataFrame, first: dt.date, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Cash collected by months after billing, per billing month and payer type, with the cumulative share.

    Covers claims billed from ``first`` until the day before ``as_of`` and cash
    posted before ``as_of``; cash posted before the billing month counts in month
    0. Postings are added up per claim and month before they meet the claims, and
    the curves run over one row per group and month, months without cash included.
    """
    keys = ["billing_month", "payer_type"]
    last = as_of - dt.timedelta(days=1)
    billed = claims.where(F.col("billed_date").between(F.lit(first), F.lit(last))).select(
        "claim_id", month_start("billed_date").alias("billing_month"), "payer_type", "billed_amount"
    )
    posted = (
        payments.where(F.col("claim_id").isNotNull() & (F.col("posted_date") < F.lit(as_of)))
        .groupBy("claim_id", month_start("posted_date").alias("posting_month"))
        .agg(F.sum("payment_amount").alias("cash"))
    )
    months = F.sequence(F.lit(0), _months_between(F.lit(last), F.col("billing_month")))
    grid = billed.groupBy(*keys).agg(F.sum("billed_amount").alias("billed")).select(*keys, F.explode(months).alias("months_after"), "billed")
    after = F.greatest(F.lit(0), _months_between(F.col("posting_month"), F.col("billing_month")))
    cash = billed.join(posted, "claim_id").groupBy(*keys, after.alias("months_after")).agg(F.sum("cash").alias("cash"))
    zero = F.lit(0).cast(SUM_TYPE)
    curve = grid.unionByName(cash, allowMissingColumns=True).groupBy(*keys, "months_after").agg(
        *[F.coalesce(F.sum(c).cast(SUM_TYPE), zero).alias(c) for c in ("billed", "cash")]
    )
    so_far = Window.partitionBy(*keys).orderBy("months_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = curve.withColumn("cumulative_cash", F.sum("cash").over(so_far).cast(SUM_TYPE))
    return running.withColumn("collected_pct", half_up_ratio("cumulative_cash", "billed", factor=100, out_type=SUM_TYPE))


def cash_forecast(waterfall: DataFrame, as_of: dt.date = DEFAULTS.as_of, months: int = 12) -> DataFrame:
    """Cash expected in each of the next ``months`` from claims already billed, per payer type.

    A billing month brings in its billed amount times the share that billing of
    the same payer type collected that many months after, taken over all billing
    months that are old enough. A month that no billing has reached yet brings
    nothing. Reads only the curve's few rows.
    """
    facts = waterfall.select("billing_month", F.coalesce("payer_type", F.lit("")).alias("type"), F.col("payer_type").isNull().alias("no_type"), "months_after", "billed", "cash")
    keys = ["type", "no_type"]
    rates = facts.groupBy(*keys, "months_after").agg((F.sum("cash").cast("double") / F.nullif(F.sum("billed").cast("double"), F.lit(0.0))).alias("rate"))
    first = F.lit(as_of.replace(day=1))
    ahead = F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))
    billed = facts.where("months_after = 0").select(*keys, "billing_month", "billed", F.explode(ahead).alias("forecast_month"))
    expected = billed.withColumn("months_after", _months_between(F.col("forecast_month"), F.col("billing_month"))).join(rates, [*keys, "months_after"], "left")
    amount = F.col("billed").cast("double") * F.coalesce("rate", F.lit(0.0))
    return expected.groupBy("forecast_month", *keys).agg(F.sum(amount).alias("expected_cash")).select(
        "forecast_month", F.when(~F.col("no_type"), F.col("type")).alias("payer_type"), "expected_cash"
    )


def match_unapplied_cash(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """The claim that each unapplied payer posting most likely pays, and how many claims it could pay.

    Candidates are the payer's claims that still miss exactly the posted amount
    against their paid amount; the one posted nearest in time is proposed. Claims
    and postings are reduced to one row per payer, amount and day, and the nearest
    days before and after are carried along in order, so that postings and
    candidates of a frequent amount are never paired with each other.
    """
    key = ["payer_id", "amount"]
    open_postings = payments.where(F.col("claim_id").isNull() & F.col("payer_id").isNotNull() & (F.col("payment_amount") > 0))
    posted = payments.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(F.sum("payment_amount").alias("posted"))
    gap = F.coalesce("paid_amount", F.lit(0)) - F.coalesce("posted", F.lit(0))
    candidates = (
        claims.where(F.col("payer_id").isNotNull()).select("claim_id", "payer_id", "paid_amount", F.col("posted_date").alias("day"))
        .join(posted, "claim_id", "left")
        .select("payer_id", gap.cast(SUM_TYPE).alias("amount"), "day", "claim_id").where("amount > 0")
        .groupBy(*key, "day").agg(F.min("claim_id").alias("claim_id"), F.count(F.lit(1)).alias("claims"))
    )
    asked = open_postings.select("payer_id", F.col("payment_amount").cast(SUM_TYPE).alias("amount"), F.col("posted_date").alias("day")).distinct()
    days = asked.withColumn("asked", F.lit(True)).unionByName(candidates, allowMissingColumns=True).groupBy(*key, "day").agg(
        F.max("asked").alias("asked"), F.min("claim_id").alias("claim_id"), F.sum("claims").alias("claims")
    )
    group, dated = Window.partitionBy(*key), F.when(F.col("day").isNotNull() & F.col("claim_id").isNotNull(), F.struct("day", "claim_id"))
    up_to, down_to = (group.orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc("day"), F.desc("day")))
    around = days.select(
        *key, "day", "asked", F.sum("claims").over(group).alias("candidates"), F.min("claim_id").over(group).alias("smallest"),
        F.last(dated, ignorenulls=True).over(up_to).alias("before"), F.last(dated, ignorenulls=True).over(down_to).alias("after"),
    ).where("asked")

    def choice(side: str) -> Column:
        apart = F.abs(F.datediff(F.col(f"{side}.day"), F.col("day")))
        return F.when(apart.isNotNull(), F.struct(apart.alias("days_apart"), F.col(f"{side}.claim_id").alias("claim_id")))

    nearest = F.coalesce(F.least(choice("before"), choice("after")), F.struct(F.lit(None).cast("int").alias("days_apart"), F.col("smallest").alias("claim_id")))
    found = around.select("payer_id", "amount", "day", "candidates", nearest.alias("nearest"))
    same = (F.col("p.payer_id") == F.col("f.payer_id")) & (F.col("p.payment_amount") == F.col("f.amount")) & F.col("p.posted_date").eqNullSafe(F.col("f.day"))
    return open_postings.alias("p").join(found.alias("f"), same, "left").select(
        "payment_id", "p.payer_id", "posted_date", "payment_amount", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        "nearest.claim_id", "nearest.days_apart",
    )
