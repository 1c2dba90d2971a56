"""Reference-list jobs: code lookups, cleaning and unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rcmspark.operators import lookups as ops
from rcmspark.plans import inputs
from rcmspark.sources.readers import read_table


def attach_denial_reason_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged denials with reference description and category, and a known-code flag."""
    return ops.attach_denial_reason_lookup(inputs.denials(spark, data_dir), read_table(spark, data_dir, "denial_reasons"))


def attach_diagnosis_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged claims with their cleaned diagnosis code's description and chapter."""
    return ops.attach_diagnosis_lookup(inputs.claims(spark, data_dir), read_table(spark, data_dir, "diagnosis_codes"))


def clean_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged claims' diagnosis codes in clean form, NULL when too short."""
    return ops.clean_diagnosis_codes(inputs.claims(spark, data_dir))


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in use that are missing from the reference lists, with counts."""
    return ops.unknown_codes_report(
        inputs.denials(spark, data_dir),
        inputs.claims(spark, data_dir),
        read_table(spark, data_dir, "denial_reasons"),
        read_table(spark, data_dir, "diagnosis_codes"),
    )
