"""Billing data that can be shared: ids become keyed tokens and dates move per patient.

Equal ids get equal tokens in every table, so joins still work, and all dates of
a patient move by the same number of days, so time spans stay as they are. Whoever
knows the secret can repeat the tokens, so keep it out of the shared copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

#: Longest distance in days that dates move back.
MOST_DAYS = 365
#: Id columns with the kind of their tokens. Payers are no patients, so their ids stay.
ID_KINDS = {"claim_id": "claim", "patient_id": "patient", "order_id": "order", "denial_id": "denial", "payment_id": "payment"}


def token(secret: str, kind: str, value: Column) -> Column:
    """Lowercase hex SHA-256 of secret, kind and id, joined by '|'; NULL for a NULL id."""
    return F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), value.cast("string")), 256)


def days_back(secret: str, patient_id: Column) -> Column:
    """By how many days a patient's dates move back, from 1 to 365; rows without a patient share one value."""
    start = F.substring(token(secret, "shift", F.coalesce(patient_id, F.lit(""))), 1, 8)
    return (F.conv(start, 16, 10).cast("long") % MOST_DAYS + 1).cast("int")


def deidentified(rows: DataFrame, secret: str, days: Column, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with tokens for ids and dates moved back by ``days``, without timestamps and the columns to leave out."""

    def shared(name: str, kind: object) -> Column:
        if name in ID_KINDS:
            return token(secret, ID_KINDS[name], F.col(name)).alias(name)
        return F.date_sub(name, days).alias(name) if isinstance(kind, DateType) else F.col(name)

    fields = [f for f in rows.schema if f.name not in leave_out and not isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    return rows.select(*[shared(f.name, f.dataType) for f in fields])


def deidentified_claims(claims: DataFrame, secret: str) -> DataFrame:
    """Staged claims without anything that names a patient."""
    return deidentified(claims, secret, days_back(secret, F.col("patient_id")))


def deidentified_events(events: DataFrame, claims: DataFrame, secret: str, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Denials or payments, with dates moved like those of their claim's patient."""
    moved = claims.select("claim_id", days_back(secret, F.col("patient_id")).alias("_days"))
    days = F.coalesce("_days", days_back(secret, F.lit(None).cast("string")))
    return deidentified(events.join(moved, "claim_id", "left").select(*events.columns, "_days"), secret, days, ("_days", *leave_out))


def deidentified_patients(patients: DataFrame, secret: str) -> DataFrame:
    """``patient_id, birth_year``: all that stays of a patient."""
    return patients.select(token(secret, "patient", F.col("patient_id")).alias("patient_id"), F.year("date_of_birth").alias("birth_year"))
