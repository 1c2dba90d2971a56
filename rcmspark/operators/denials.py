"""Denial reports: the summary mart, rates, trends, outcomes and worklists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.functions.dates import month_start, week_start
from rcmspark.functions.numeric import half_up_ratio, pct
from rcmspark.operators.metrics import (
    with_days_to_resolve,
    with_percentage,
    with_run_timestamp,
    with_running_total,
    with_surrogate_key,
)
from rcmspark.operators.ranking import rank_within

SUM_TYPE = "decimal(24,2)"
AVG_TYPE = "decimal(20,6)"

SUMMARY_KEYS = [
    "denial_month", "payer_id", "payer_name", "payer_type",
    "denial_reason_code", "denial_reason_description", "denial_category",
]

# Order of a payer's rows for the running denied total. Rows of one month are
# ordered by their other keys so that the running total is deterministic.
RUNNING_TOTAL_ORDER = [
    "denial_month", "denial_reason_code", "denial_reason_description",
    "denial_category", "payer_name", "payer_type",
]

DENIAL_SUMMARY_COLUMNS = [
    "denial_summary_id", *SUMMARY_KEYS,
    "denial_count", "affected_claims", "affected_patients",
    "total_denied_amount", "avg_denied_amount", "total_recovered_amount",
    "recovered_count", "open_count", "recovery_rate_pct", "recovery_dollar_rate_pct",
    "avg_days_to_resolve", "cumulative_denied_by_payer", "refreshed_at",
]


def within_lookback(df: DataFrame, date_col: str, as_of: dt.date, days: int) -> DataFrame:
    """Rows dated on or after ``as_of - days``; no upper bound, NULL dates out.

    A plain comparison with a date literal reaches the Parquet scan as a
    pushed filter, so older row groups are skipped.
    """
    return df.where(F.col(date_col) >= F.lit(as_of - dt.timedelta(days=days)))


def attach_claim_payer(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """Replace each denial's payer with its claim's payer id, name and type.

    The denial's own payer is dropped; denials whose claim is not staged keep
    a NULL payer.
    """
    payer = claims.select(F.col("claim_id").alias("_claim_key"), "payer_id", "payer_name", "payer_type")
    keyed = denials.withColumn("_claim_key", spread_claim_key(denials)).drop("payer_id")
    return keyed.join(payer, "_claim_key", "left").drop("_claim_key")


def spread_claim_key(denials: DataFrame) -> Column:
    """The claim id, or a value of the row's own that matches no claim where it is NULL.

    Rows without a claim id would otherwise all meet in one task of a join.
    """
    return F.coalesce(F.col("claim_id"), F.concat(F.lit("_null_"), F.xxhash64(*denials.columns).cast("string")))


def denial_summary(
    denials: DataFrame,
    claims: DataFrame,
    *,
    as_of: dt.date = DEFAULTS.as_of,
    lookback_days: int = DEFAULTS.denial_lookback_days,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Recent denials by month, claim payer and reason, with rates and a running total."""
    recent = within_lookback(denials, "denial_date", as_of, lookback_days)
    joined = attach_claim_payer(recent, claims).select("*", month_start("denial_date").alias("denial_month"))
    return summarize_denials(joined, run_ts=run_ts or default_run_ts(as_of))


def summarize_denials(joined: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Group payer-attached denials on the seven summary keys and finish the mart."""
    days = F.col("days_to_resolve")
    agg = with_days_to_resolve(joined).groupBy(*SUMMARY_KEYS).agg(
        F.count_distinct("denial_id").alias("denial_count"),
        F.count_distinct("claim_id").alias("affected_claims"),
        F.count_distinct("patient_id").alias("affected_patients"),
        F.sum("denied_amount").cast(SUM_TYPE).alias("total_denied_amount"),
        F.count("denied_amount").alias("_denied_n"),
        F.sum("recovered_amount").cast(SUM_TYPE).alias("total_recovered_amount"),
        F.count_if(F.col("is_recovered")).alias("recovered_count"),
        F.count_if(F.col("is_open")).alias("open_count"),
        F.sum(F.when(F.col("resolved_date").isNotNull(), days)).alias("_days_sum"),
        F.count(F.when(F.col("resolved_date").isNotNull(), days)).alias("_days_n"),
    )
    t = agg.select(
        "*",
        half_up_ratio("total_denied_amount", "_denied_n", scale=6, out_type=AVG_TYPE).alias("avg_denied_amount"),
        half_up_ratio("_days_sum", "_days_n", scale=6, out_type=AVG_TYPE).alias("avg_days_to_resolve"),
    )
    t = with_percentage(t, "recovery_rate_pct", "recovered_count", "denial_count")
    t = with_percentage(t, "recovery_dollar_rate_pct", "total_recovered_amount", "total_denied_amount")
    order = [F.col(c).asc_nulls_last() for c in RUNNING_TOTAL_ORDER]
    t = with_running_total(t, "cumulative_denied_by_payer", "total_denied_amount", ["payer_id"], order)
    t = with_surrogate_key(t, "denial_summary_id", ["denial_month", "payer_id", "denial_reason_code"])
    return with_run_timestamp(t, "refreshed_at", run_ts).select(*DENIAL_SUMMARY_COLUMNS)


def reduced_denial_summary(
    denials: DataFrame,
    claims: DataFrame,
    *,
    as_of: dt.date = DEFAULTS.as_of,
    lookback_days: int = 30,
) -> DataFrame:
    """Recent denials by month, claim payer id and reason code: distinct ids and amount."""
    recent = within_lookback(denials, "denial_date", as_of, lookback_days)
    joined = attach_claim_payer(recent, claims).withColumn("denial_month", month_start("denial_date"))
    return joined.groupBy("denial_month", "payer_id", "denial_reason_code").agg(
        F.count_distinct("denial_id").alias("denial_count"),
        F.sum("denied_amount").cast(SUM_TYPE).alias("total_denied_amount"),
    )


def denied_claims(denials: DataFrame) -> DataFrame:
    """Distinct claim ids that carry at least one denial."""
    return denials.where(F.col("claim_id").isNotNull()).select("claim_id").distinct()


def denial_rate_by(claims: DataFrame, denials: DataFrame, by: str) -> DataFrame:
    """Share of claims denied at least once, per claim attribute ``by``.

    Denials are reduced to distinct claim ids before the join, so the join
    neither fans out nor carries denial columns; denials of unknown claims
    find no partner and drop out. Staged claims hold one row per claim id,
    so after this one-to-one join the distinct counts are plain counts,
    which aggregate map-side without a shuffle per claim id.
    """
    flagged = claims.select("claim_id", by).join(
        denied_claims(denials).withColumn("_denied", F.lit(1)), "claim_id", "left"
    )
    agg = flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count("_denied").alias("denied_claims"),
    )
    return agg.select(by, "claims", "denied_claims", pct("denied_claims", "claims").alias("denial_rate_pct"))


def denial_rate_by_reason(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Per reason code, distinct staged claims denied for it over all staged claims.

    ``claims`` needs only the ``claim_id`` column, one row per staged claim.

    The denominator is one global count, computed as a one-row aggregate and
    attached with a join on a constant key, which Spark plans as a broadcast
    of that single row.
    """
    staged_ids = claims.select("claim_id")
    matched = denials.select("claim_id", "denial_reason_code").join(staged_ids, "claim_id", "left_semi")
    per_reason = matched.groupBy("denial_reason_code").agg(F.count_distinct("claim_id").alias("denied_claims"))
    total = staged_ids.agg(F.count(F.lit(1)).alias("_claims")).withColumn("_k", F.lit(1))
    out = per_reason.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k", "inner")
    return out.select("denial_reason_code", "denied_claims", pct("denied_claims", "_claims").alias("denial_rate_pct"))


def denial_history_per_claim(denials: DataFrame) -> DataFrame:
    """Per claim, all-time denial rows, latest denial date and any open denial."""
    return (
        denials.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("total_denials"),
            F.max("denial_date").alias("most_recent_denial_date"),
            F.bool_or("is_open").alias("has_open_denial"),
        )
    )


def denial_weekly_trend(denials: DataFrame) -> DataFrame:
    """Denials per Monday-start week and category: distinct ids and amount."""
    return (
        denials.where(F.col("denial_date").isNotNull())
        .withColumn("denial_week", week_start("denial_date"))
        .groupBy("denial_week", "denial_category")
        .agg(
            F.count_distinct("denial_id").alias("denial_count"),
            F.sum("denied_amount").cast(SUM_TYPE).alias("denied_amount"),
        )
    )


def recovery_by_category(denials: DataFrame) -> DataFrame:
    """Appeal outcomes and dollars per denial category over all time."""
    status = F.col("appeal_status")
    agg = denials.groupBy("denial_category").agg(
        F.count(F.lit(1)).alias("denials"),
        F.count_if(status.isin("PENDING", "UPHELD", "OVERTURNED")).alias("appealed"),
        F.count_if(status == "OVERTURNED").alias("overturned"),
        F.sum("denied_amount").cast(SUM_TYPE).alias("denied_amount"),
        F.sum("recovered_amount").cast(SUM_TYPE).alias("recovered_amount"),
    )
    return agg.withColumn("overturn_rate_pct", pct("overturned", "appealed"))


def days_to_resolve_percentiles(denials: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days to resolve, per category.

    ``percentile_disc`` keeps a value-to-count map per group; days are small
    integers, so the map stays small however many rows a category holds, and
    partial maps merge before the shuffle.
    """
    days = F.datediff("resolved_date", "denial_date")
    resolved = denials.where(F.col("resolved_date").isNotNull() & F.col("denial_date").isNotNull()).withColumn(
        "days", days
    )
    return resolved.groupBy("denial_category").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("p50_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def duplicate_denials(denials: DataFrame) -> DataFrame:
    """Denial ids loaded more than once: rows, distinct versions, inflated amount."""
    cols = [c for c in denials.columns if c != "_loaded_at"]
    versions = F.count_distinct(F.struct(*cols))
    agg = denials.groupBy("denial_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        versions.alias("distinct_versions"),
        (F.sum("denied_amount") - F.max("denied_amount")).cast(SUM_TYPE).alias("extra_denied_amount"),
    )
    return agg.where(F.col("occurrences") > 1)


def orphan_denials(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """Denials whose claim is not staged (or NULL), with the denial's own payer.

    ``claims`` needs only the ``claim_id`` column of the staged claims.
    """
    staged = claims.select(F.col("claim_id").alias("_claim_key"))
    keyed = denials.withColumn("_claim_key", spread_claim_key(denials))
    return keyed.join(staged, "_claim_key", "left_anti").select(
        "denial_id", "claim_id", "payer_id", "denial_date", "denied_amount"
    )


def appeal_worklist(denials: DataFrame, claims: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Open denials ranked by denied amount within the claim payer.

    Exact repeats collapse to one row; differing rows under one id stay. The
    rank is dense over (denied amount descending, NULLs last; denial id).
    """
    open_rows = denials.where(F.col("is_open")).drop("_loaded_at").distinct()
    with_payer = attach_claim_payer(open_rows, claims).select(
        "denial_id",
        "claim_id",
        "payer_id",
        "denial_reason_code",
        "denied_amount",
        F.datediff(F.lit(as_of), F.col("denial_date")).alias("age_days"),
    )
    order = [F.col("denied_amount").desc_nulls_last(), F.col("denial_id").asc()]
    return rank_within(with_payer, ["payer_id"], order, "payer_rank", dense=True)


def denial_rate_by_month(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Per billing month and claim payer: claims billed, claims denied at least once, and the rate.

    As in :func:`denial_rate_by`, one staged row per claim makes the counts plain counts.
    """
    flagged = (
        claims.where(F.col("billed_date").isNotNull())
        .select("claim_id", "payer_id", month_start("billed_date").alias("billing_month"))
        .join(denied_claims(denials).withColumn("_denied", F.lit(1)), "claim_id", "left")
    )
    agg = flagged.groupBy("billing_month", "payer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count("_denied").alias("denied_claims"),
    )
    return agg.select("billing_month", "payer_id", "claims", "denied_claims",
                      pct("denied_claims", "claims").alias("denial_rate_pct"))


def denial_appeal_turnaround(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """Per claim payer and reason code: appealed denials and mean days to appeal and to resolve.

    A denial is appealed when it has an appeal date. Days to appeal run from
    the denial date to the appeal date; days to resolve from the appeal date
    to the resolved date, over appealed rows that are resolved. Means are
    exact to 6 places; negative spans are kept.
    """
    appealed = attach_claim_payer(denials.where(F.col("appeal_date").isNotNull()), claims)
    to_appeal = F.datediff("appeal_date", "denial_date")
    to_resolve = F.datediff("resolved_date", "appeal_date")
    agg = appealed.groupBy("payer_id", "denial_reason_code").agg(
        F.count(F.lit(1)).alias("appealed"),
        F.count("resolved_date").alias("resolved"),
        F.sum(to_appeal).alias("_appeal_sum"),
        F.count(to_appeal).alias("_appeal_n"),
        F.sum(to_resolve).alias("_resolve_sum"),
        F.count(to_resolve).alias("_resolve_n"),
    )
    return agg.select(
        "payer_id", "denial_reason_code", "appealed", "resolved",
        half_up_ratio("_appeal_sum", "_appeal_n", scale=6, out_type=AVG_TYPE).alias("avg_days_to_appeal"),
        half_up_ratio("_resolve_sum", "_resolve_n", scale=6, out_type=AVG_TYPE).alias("avg_days_appeal_to_resolve"),
    )
