"""Data checks on staged tables and marts, and approximate dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accepted values of the checked status and category columns, as staged.
ACCEPTED_DENIAL_CATEGORIES = ["CLINICAL", "ADMINISTRATIVE", "AUTHORIZATION", "CODING", "DUPLICATE"]
ACCEPTED_APPEAL_STATUSES = ["NOT_APPEALED", "PENDING", "UPHELD", "OVERTURNED"]
ACCEPTED_PAYER_TYPES = [
    "COMMERCIAL", "MEDICARE", "MEDICAID", "MANAGED_MEDICAID", "TRICARE", "SELF_PAY", "WORKERS_COMP",
]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per checked column: NULL rows (an empty string is not NULL) and pass flag.

    All columns are counted in one aggregation pass, then unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_count")
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") == 0).alias("passed"),
    )


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL grain keys held by more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )


def unaccepted_values(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    """Non-NULL values outside ``accepted``, compared exactly, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def payer_name_variants(claims: DataFrame) -> DataFrame:
    """Payer ids seen under more than one payer name or payer type spelling.

    Claims are counted per (payer, name, type) spelling in one pass; every
    later step works on those few rows per payer, however many claims a
    payer holds.
    """
    with_payer = claims.where(F.col("payer_id").isNotNull())
    per_spelling = with_payer.groupBy("payer_id", "payer_name", "payer_type").agg(F.count(F.lit(1)).alias("n"))
    named = per_spelling.select("*", F.sum("n").over(Window.partitionBy("payer_id", "payer_name")).alias("name_n"))
    out = named.groupBy("payer_id").agg(
        F.count_distinct("payer_name").alias("name_variants"),
        F.count_distinct("payer_type").alias("type_variants"),
        F.sum("n").alias("claims"),
        F.min_by(
            "payer_name",
            F.when(F.col("payer_name").isNotNull(), F.struct((-F.col("name_n")).alias("n"), "payer_name")),
        ).alias("top_name"),
    )
    out = out.where((F.col("name_variants") > 1) | (F.col("type_variants") > 1))
    return out.select("payer_id", "name_variants", "type_variants", F.col("claims").cast("bigint"), "top_name")


def key_collisions(df: DataFrame, table: str, key: str, variant_cols: list[str]) -> DataFrame:
    """Surrogate keys held by several rows, with the distinct variants among them (NULL is a value)."""
    return (
        df.groupBy(F.col(key).alias("surrogate_key"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*variant_cols)).alias("variants"),
        )
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), "surrogate_key", "rows", "variants")
    )


def approx_distinct_patients(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients billed per month and payer (HyperLogLog++).

    Each group keeps a fixed-size sketch that merges across tasks, so the
    shuffle carries one sketch per group and task instead of patient ids.
    """
    return (
        claims.where(F.col("billed_date").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy(F.trunc("billed_date", "month").alias("billing_month"), "payer_id")
        .agg(F.approx_count_distinct("patient_id", rsd=rsd).alias("approx_patients"))
    )


def approx_days_quantiles(aged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days outstanding of open AR per payer."""
    open_rows = aged.where(F.col("is_open_ar") & F.col("days_outstanding").isNotNull())
    q = F.percentile_approx("days_outstanding", [0.5, 0.9], accuracy)
    return open_rows.groupBy("payer_id").agg(F.count(F.lit(1)).alias("open_claims"), q.alias("_q")).select(
        "payer_id",
        "open_claims",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def top_denial_reasons(denials: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Reason codes holding at least ``min_share`` of a month's denial rows, with their counts.

    Reason codes form a short fixed list, so counts per month and code are a
    small aggregate built with map-side combining; exact counts are cheaper
    than a frequency sketch here and meet any approximation bound.
    """
    per_code = (
        denials.where(F.col("denial_date").isNotNull() & F.col("denial_reason_code").isNotNull())
        .groupBy(F.trunc("denial_date", "month").alias("denial_month"), "denial_reason_code")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    month_total = F.sum("approx_count").over(Window.partitionBy("denial_month"))
    share = int(round(min_share * 10_000))
    return (
        per_code.withColumn("_total", month_total)
        .where(F.col("approx_count") * 10_000 >= F.col("_total") * share)
        .select("denial_month", "denial_reason_code", "approx_count")
    )
