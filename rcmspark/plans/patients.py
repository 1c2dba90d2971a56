"""Patient jobs: the index of persons and the copy of the billing data that names none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rcmspark.operators import deidentify, persons
from rcmspark.plans import inputs
from rcmspark.sources.readers import read_table
from rcmspark.sources.sinks import write_table


def patient_master_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every registered patient."""
    return persons.patient_master_index(read_table(spark, data_dir, "patients"))


def deidentify_billing(spark: SparkSession, data_dir: str, *, secret: str = "demo", root: str | None = None) -> DataFrame:
    """De-identified claims, written with denials, payments and patients as tables ``shared_*``.

    Choose a ``secret`` of your own for data that leaves the house.
    """
    scope = f"{data_dir.rstrip('/')}#shared"
    claims = inputs.claims(spark, data_dir)
    # Kept by the executors only: a stored table of patients and claims would undo the tokens.
    owners = claims.select("claim_id", "patient_id").persist()
    tables = {
        "shared_denials": deidentify.deidentified_events(inputs.denials(spark, data_dir), owners, secret),
        "shared_payments": deidentify.deidentified_events(inputs.payments(spark, data_dir), owners, secret, ("check_number",)),
        "shared_patients": deidentify.deidentified_patients(inputs.patients(spark, data_dir), secret),
    }
    for name, table in tables.items():
        write_table(table, name, root=root, scope=scope)
    owners.unpersist()
    return write_table(deidentify.deidentified_claims(claims, secret), "shared_claims", root=root, scope=scope)
