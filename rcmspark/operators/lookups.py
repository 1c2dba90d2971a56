"""Reference-list lookups: denial reasons and diagnosis codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcmspark.functions.text import clean_diagnosis_code


def attach_denial_reason_lookup(denials: DataFrame, reasons: DataFrame) -> DataFrame:
    """Reference description and category per staged denial row, and whether the code is known."""
    ref = reasons.select(
        F.col("reason_code").alias("denial_reason_code"),
        F.col("description").alias("reference_description"),
        F.col("denial_category").alias("reference_category"),
        F.lit(True).alias("_known"),
    )
    joined = denials.select("denial_id", "denial_reason_code").join(ref, "denial_reason_code", "left")
    return joined.select(
        "denial_id",
        "denial_reason_code",
        "reference_description",
        "reference_category",
        F.coalesce(F.col("_known"), F.lit(False)).alias("is_known_code"),
    )


def clean_diagnosis_codes(claims: DataFrame) -> DataFrame:
    """Per staged claim: the staged diagnosis code and its cleaned form."""
    return claims.select(
        "claim_id",
        F.col("primary_diagnosis_code").alias("raw_code"),
        clean_diagnosis_code("primary_diagnosis_code").alias("clean_code"),
    )


def attach_diagnosis_lookup(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Description and chapter of each claim's cleaned diagnosis code, exact match only."""
    ref = codes.select(F.col("icd10_code").alias("clean_code"), "description", "chapter", F.lit(True).alias("_known"))
    joined = clean_diagnosis_codes(claims).join(ref, "clean_code", "left")
    return joined.select(
        "claim_id", "clean_code", "description", "chapter",
        F.coalesce(F.col("_known"), F.lit(False)).alias("is_known_code"),
    )


def unknown_codes_report(denials: DataFrame, claims: DataFrame, reasons: DataFrame, codes: DataFrame) -> DataFrame:
    """Denial reason and diagnosis codes in use that are missing from their lists, with counts.

    Codes are counted first (partial aggregation collapses the rows to one
    per code), and only the distinct codes meet the reference lists.
    """
    reason_counts = (
        denials.where(F.col("denial_reason_code").isNotNull())
        .groupBy(F.col("denial_reason_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .join(reasons.select(F.col("reason_code").alias("code")), "code", "left_anti")
        .select(F.lit("denial_reason").alias("code_kind"), "code", "occurrences")
    )
    diag_counts = (
        clean_diagnosis_codes(claims)
        .where(F.col("clean_code").isNotNull())
        .groupBy(F.col("clean_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .join(codes.select(F.col("icd10_code").alias("code")), "code", "left_anti")
        .select(F.lit("diagnosis").alias("code_kind"), "code", "occurrences")
    )
    return reason_counts.unionByName(diag_counts)
