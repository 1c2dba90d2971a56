"""Accounts-receivable reports over aged claims.

The mart aggregates first and applies its windows to the aggregated rows only
(a few rows per payer), so the payer and grand totals never sort detail rows
and never gather them into one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS
from rcmspark.functions.aging import age_days, aging_bucket
from rcmspark.functions.numeric import half_up_ratio, pct
from rcmspark.operators.aging import above_min_balance, with_aging, with_claim_flags
from rcmspark.operators.metrics import (
    round_money,
    with_grand_total,
    with_group_total,
    with_percentage,
    with_run_timestamp,
    with_shares,
    with_surrogate_key,
)
from rcmspark.operators.ranking import rank_within

AR_GROUP = ["payer_id", "payer_name", "payer_type", "ar_aging_bucket", "ar_aging_bucket_order"]
SUM_TYPE = "decimal(24,2)"

AR_MART_COLUMNS = [
    "aging_id", "payer_id", "payer_name", "payer_type", "ar_aging_bucket", "ar_aging_bucket_order",
    "claim_count", "patient_count", "outstanding_balance", "avg_balance_per_claim", "total_billed",
    "payer_total_ar", "grand_total_ar", "pct_of_payer_ar", "pct_of_total_ar",
    "claims_with_open_denial", "balance_with_open_denial", "open_denial_rate_pct", "refreshed_at",
]


def open_ar(aged: DataFrame) -> DataFrame:
    """Aged claims that are open receivables."""
    return aged.where(F.col("is_open_ar"))


def ar_by_payer_bucket(open_claims: DataFrame, claims_unique: bool = False) -> DataFrame:
    """Open receivables per payer spelling and bucket. Empty buckets give no row.

    With ``claims_unique`` (one row per claim id, as aged claims built without
    a patient join are) the distinct claim count is a plain row count, which
    leaves a single distinct aggregate and so a smaller shuffle.
    """
    bal = F.col("outstanding_balance")
    claims = F.count(F.lit(1)) if claims_unique else F.count_distinct("claim_id")
    return open_claims.groupBy(*AR_GROUP).agg(
        claims.alias("claim_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        F.sum(bal).cast(SUM_TYPE).alias("balance_sum"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("billed_amount").cast(SUM_TYPE).alias("total_billed"),
        F.count_if(F.col("has_open_denial")).alias("claims_with_open_denial"),
        F.sum(F.when(F.col("has_open_denial"), bal).otherwise(F.lit(0))).cast(SUM_TYPE).alias(
            "balance_with_open_denial"
        ),
    )


def ar_aging_mart(aged: DataFrame, run_ts: dt.datetime | None = None, claims_unique: bool = False) -> DataFrame:
    """Open AR by payer and bucket with totals, shares and open-denial exposure.

    ``avg_balance_per_claim`` is the balance sum over the row count, rounded
    once; shares are computed on unrounded sums and rounded half-up last.
    """
    grouped = ar_by_payer_bucket(open_ar(aged), claims_unique)
    t = with_group_total(grouped, "payer_total_ar", "balance_sum", ["payer_id"])
    t = with_grand_total(t, "grand_total_ar", "balance_sum")
    t = with_shares(t, "balance_sum", {"pct_of_payer_ar": "payer_total_ar", "pct_of_total_ar": "grand_total_ar"})
    t = with_percentage(t, "open_denial_rate_pct", "claims_with_open_denial", "claim_count")
    t = t.select(
        "*",
        F.col("balance_sum").alias("outstanding_balance"),
        half_up_ratio("balance_sum", "row_count", out_type=SUM_TYPE).alias("avg_balance_per_claim"),
    )
    t = round_money(t, ["outstanding_balance", "total_billed", "payer_total_ar", "grand_total_ar",
                        "balance_with_open_denial"])
    t = with_surrogate_key(t, "aging_id", ["payer_id", "ar_aging_bucket"])
    return with_run_timestamp(t, "refreshed_at", run_ts).select(*AR_MART_COLUMNS)


def ar_aging_by_bounds(aged: DataFrame) -> DataFrame:
    """Open AR reduced to payer id and bucket: distinct claims and balance."""
    return (
        open_ar(aged)
        .groupBy("payer_id", "ar_aging_bucket", "ar_aging_bucket_order")
        .agg(
            F.count_distinct("claim_id").alias("claim_count"),
            F.sum("outstanding_balance").cast(SUM_TYPE).alias("outstanding_balance"),
        )
    )


def ar_aging_wide(aged: DataFrame) -> DataFrame:
    """One row per payer name: balances in the four fixed ranges and the total.

    Rows are all aged claims, open or not. Ages that are negative or NULL
    count in ``total_ar`` but in no range, so the ranges need not add up.
    """
    days = F.col("days_outstanding")
    bal = F.col("outstanding_balance")

    def in_range(cond):
        return F.coalesce(F.sum(F.when(cond, bal).otherwise(F.lit(0))), F.lit(0)).cast(SUM_TYPE)

    return aged.groupBy("payer_name").agg(
        in_range(days.between(0, 30)).alias("bucket_0_30"),
        in_range(days.between(31, 60)).alias("bucket_31_60"),
        in_range(days.between(61, 90)).alias("bucket_61_90"),
        in_range(days > 90).alias("bucket_90_plus"),
        F.sum(bal).cast(SUM_TYPE).alias("total_ar"),
    )


def reconcile_failures(
    df: DataFrame,
    bucket_col: str = "outstanding_balance",
    total_col: str = "payer_total_ar",
    tolerance: Decimal = DEFAULTS.reconcile_tolerance,
) -> DataFrame:
    """Payers whose bucket balances miss their payer total by more than the tolerance.

    A NULL variance passes, as a comparison with NULL is not true.
    """
    per_payer = df.groupBy("payer_id").agg(
        F.sum(bucket_col).cast(SUM_TYPE).alias("bucket_sum"),
        F.max(total_col).cast(SUM_TYPE).alias("payer_total"),
    )
    return per_payer.withColumn("variance", F.abs(F.col("bucket_sum") - F.col("payer_total")).cast(SUM_TYPE)).where(
        F.col("variance") > F.lit(Decimal(str(tolerance)))
    )


def reconcile_buckets(
    df: DataFrame,
    bucket_col: str = "outstanding_balance",
    total_col: str = "payer_total_ar",
    tolerance: Decimal = DEFAULTS.reconcile_tolerance,
) -> DataFrame:
    """Exactly one row, ``failure_count``: the number of failing payers (0 passes)."""
    return reconcile_failures(df, bucket_col, total_col, tolerance).agg(
        F.count(F.lit(1)).alias("failure_count")
    )


def ar_aging_as_of_series(
    claims: DataFrame,
    as_of_dates: list[dt.date],
    *,
    bounds: tuple[int, int, int] = DEFAULTS.bounds,
    min_balance: Decimal = DEFAULTS.ar_min_balance,
) -> DataFrame:
    """AR by payer type and bucket at each as-of date, as if run on that date.

    Each claim row is repeated once per as-of date by exploding a literal
    array, so the series costs one scan and one aggregation; the partial
    aggregate collapses the repeats before the shuffle. Balances are today's
    current versions, not rebuilt for the past.
    """
    base = with_claim_flags(above_min_balance(claims, min_balance)).where(F.col("is_open_ar"))
    dates = F.array(*[F.lit(d) for d in as_of_dates])
    exploded = base.select(
        "claim_id", "payer_type", "billed_date", "paid_date", "outstanding_balance",
        F.explode(dates).alias("as_of"),
    ).where(F.col("billed_date") <= F.col("as_of"))
    label, _ = aging_bucket(age_days("billed_date", "paid_date", F.col("as_of")), bounds)
    return (
        exploded.withColumn("ar_aging_bucket", label)
        .groupBy("as_of", "payer_type", "ar_aging_bucket")
        .agg(
            F.count_distinct("claim_id").alias("claim_count"),
            F.sum("outstanding_balance").cast(SUM_TYPE).alias("outstanding_balance"),
        )
    )


def top_payers_open_ar(aged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` payers holding the most open AR, with their share of all open AR.

    The total includes claims without a payer. Ranking runs on one row per
    payer, after aggregation.
    """
    per_payer = open_ar(aged).groupBy("payer_id").agg(
        F.sum("outstanding_balance").cast(SUM_TYPE).alias("open_ar"),
        F.count_distinct("claim_id").alias("claim_count"),
    )
    total = per_payer.withColumn("_total", F.sum("open_ar").over(Window.partitionBy()))
    ranked = total.where(F.col("payer_id").isNotNull()).withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("open_ar").desc(), F.col("payer_id").asc())),
    )
    return ranked.where(F.col("rank") <= n).select(
        F.col("rank").cast("int").alias("rank"),
        "payer_id",
        "open_ar",
        "claim_count",
        pct("open_ar", "_total").alias("pct_of_total"),
    )


def patient_open_balance(aged: DataFrame, patients: DataFrame) -> DataFrame:
    """Open AR per patient: claims, balance, oldest bucket, whether the patient is on file."""
    per_patient = (
        open_ar(aged)
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count_distinct("claim_id").alias("open_claims"),
            F.sum("outstanding_balance").cast(SUM_TYPE).alias("open_balance"),
            F.max("ar_aging_bucket_order").alias("oldest_bucket_order"),
        )
    )
    known = patients.select("patient_id").distinct().withColumn("has_patient_record", F.lit(True))
    return per_patient.join(known, "patient_id", "left").select(
        "patient_id",
        "open_claims",
        "open_balance",
        F.col("oldest_bucket_order").cast("int").alias("oldest_bucket_order"),
        F.coalesce(F.col("has_patient_record"), F.lit(False)).alias("has_patient_record"),
    )


def ar_worklist(aged: DataFrame) -> DataFrame:
    """Open claims over the last bound or with an open denial, ranked by balance within payer.

    Ranks are positions 1, 2, 3 without gaps: balance descending, then claim
    id ascending as text. The ranking splits a payer that holds most of the
    list across tasks (see :func:`rank_within`).
    """
    picked = open_ar(aged).where((F.col("ar_aging_bucket_order") == 4) | F.col("has_open_denial")).select(
        "claim_id", "payer_id", "ar_aging_bucket", "days_outstanding", "outstanding_balance", "has_open_denial"
    )
    order = [F.col("outstanding_balance").desc(), F.col("claim_id").asc()]
    return rank_within(picked, ["payer_id"], order, "payer_rank")


def balance_by_bucket(
    claims: DataFrame,
    keys: list[str],
    *,
    as_of: dt.date,
    bounds: tuple[int, int, int] = DEFAULTS.bounds,
    min_balance: Decimal = DEFAULTS.ar_min_balance,
) -> DataFrame:
    """Claims above the balance floor aged to ``as_of``: distinct claims and balance per key and bucket.

    The claims need ``claim_id``, ``billed_date``, ``paid_date`` and
    ``outstanding_balance`` plus the grouping ``keys``.
    """
    aged = with_aging(above_min_balance(claims, min_balance), as_of, bounds)
    return aged.groupBy(*keys, "ar_aging_bucket").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.sum("outstanding_balance").cast(SUM_TYPE).alias("outstanding_balance"),
    )


def days_in_ar(
    claims: DataFrame,
    as_of: dt.date,
    window_days: int = 90,
    min_balance: Decimal = DEFAULTS.ar_min_balance,
) -> DataFrame:
    """Days in A/R per payer: open AR over the average daily billing of the trailing window.

    Open AR is the balance of staged claims that the aging counts as open
    receivables; billing counts claims billed in the ``window_days`` days
    before the as-of date. Both come from one pass over the staged claims,
    so payers with only one of the two keep a row.
    """
    start = as_of - dt.timedelta(days=window_days)
    flagged = with_claim_flags(claims)
    is_open = (F.col("outstanding_balance") > F.lit(Decimal(str(min_balance)))) & F.col("is_open_ar")
    in_window = (F.col("billed_date") >= F.lit(start)) & (F.col("billed_date") < F.lit(as_of))
    zero = F.lit(0).cast("decimal(14,2)")
    per_payer = flagged.groupBy("payer_id").agg(
        F.sum(F.when(is_open, F.col("outstanding_balance")).otherwise(zero)).cast(SUM_TYPE).alias("open_ar"),
        F.sum(F.when(in_window, F.coalesce(F.col("billed_amount"), F.lit(0))).otherwise(zero)).cast(SUM_TYPE).alias(
            "billed_in_window"
        ),
        F.max(is_open | in_window).alias("_relevant"),
    ).where("_relevant")
    return per_payer.select(
        "payer_id",
        "open_ar",
        "billed_in_window",
        half_up_ratio("billed_in_window", F.lit(window_days), out_type=SUM_TYPE).alias("avg_daily_billed"),
        half_up_ratio("open_ar", "billed_in_window", factor=window_days, out_type="decimal(12,2)").alias("days_in_ar"),
    )
