"""Claim versions: history per claim and merging new versions into staged claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.operators.staging import (
    STAGED_CLAIM_COLUMNS,
    latest_per_key,
    typed_claims,
    version_order,
    version_order_columns,
)


def claim_version_history(raw: DataFrame) -> DataFrame:
    """Per claim: distinct raw versions, update-time range, NULL-stamped versions, status change.

    One pass over the raw rows: exact repeats are removed first (a partial
    aggregate on the whole row), then each claim's versions are summarised in
    one aggregation, where the current status is the status of the version
    that wins under the staging order (the maximum of a struct of the typed
    columns in that order, NULLs lowest). Long free-text columns
    (``remarks``) take part in the repeat check through their SHA-256 digest,
    so the shuffle carries 32 bytes instead of the text. The status changed when
    its least and greatest values differ, NULL being a value of its own, which
    takes no distinct count and so combines before the shuffle.
    """
    rows = raw.where(F.col("claim_id").isNotNull())
    if "remarks" in rows.columns:
        rows = rows.withColumn("remarks", F.sha2(F.col("remarks"), 256))
    versions = rows.dropDuplicates()
    typed = typed_claims(versions).drop("_loaded_at")
    order = [c for c in version_order_columns(STAGED_CLAIM_COLUMNS)]
    status = F.struct(F.col("claim_status_code").isNull(), F.coalesce("claim_status_code", F.lit("")))
    summary = typed.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated_versions"),
        F.max(F.struct(*order)).alias("_current"),
        (F.min(status) != F.max(status)).alias("status_changed"),
    )
    return summary.select(
        "claim_id", "version_count", "first_updated_at", "last_updated_at", "null_updated_versions",
        F.col("_current.claim_status_code").alias("current_status"), "status_changed",
    )


def merge_claim_versions(stored: DataFrame, batch_raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Staged claims after merging a batch of raw versions into a stored staged table.

    The stored rows and the batch's typed versions compete under the staging
    order; a batch version replaces a stored claim only when it wins, and on
    a complete tie the stored row stays, so merging the same batch again
    changes nothing.
    """
    incoming = typed_claims(batch_raw, run_ts).withColumn("_from_batch", F.lit(1))
    current = stored.select(*STAGED_CLAIM_COLUMNS).withColumn("_from_batch", F.lit(0))
    order = [*version_order(STAGED_CLAIM_COLUMNS), F.col("_from_batch").asc()]
    return latest_per_key(current.unionByName(incoming), "claim_id", order).drop("_from_batch")


def claim_bucket(buckets: int):
    """Stable hash bucket of a claim id, the partition column of a mergeable staged table.

    The id is hashed as text, so raw (numeric) and staged (text) ids agree.
    """
    return F.pmod(F.xxhash64(F.col("claim_id").cast("string")), F.lit(buckets)).cast("int")


# Columns of the claim history besides the claim id and the validity.
HISTORY_COLUMNS = [c for c in STAGED_CLAIM_COLUMNS if c not in ("claim_id", "updated_at", "_loaded_at")]


def claim_history(versions: DataFrame) -> DataFrame:
    """Typed claim versions as a dated history: one row per claim and update time, valid until the next one.

    Of versions with the same update time, the one that staging prefers is kept.
    An unknown update time comes first. Both steps work within a claim, so one
    shuffle by claim serves them.
    """
    kept = latest_per_key(versions.repartition("claim_id"), ["claim_id", "updated_at"], version_order(STAGED_CLAIM_COLUMNS))
    later = Window.partitionBy("claim_id").orderBy(F.asc_nulls_first("updated_at"))
    return kept.select(
        "claim_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(later).alias("valid_to"),
        F.lead(F.lit(True)).over(later).isNull().alias("is_current"), *HISTORY_COLUMNS,
    )


def extend_claim_history(stored: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """The history after more raw versions arrived, wherever in time they belong.

    Which version of an update time is kept depends on the versions alone, so loads
    may come in any order, overlap or be repeated.
    """
    known = stored.select("claim_id", F.col("valid_from").alias("updated_at"), *HISTORY_COLUMNS)
    return claim_history(known.unionByName(typed_claims(batch_raw).drop("_loaded_at")))
