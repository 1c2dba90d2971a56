"""Claim version jobs: version history and incremental merge of staged claims."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.config import default_run_ts
from rcmspark.operators import staging
from rcmspark.operators.versions import claim_version_history as history
from rcmspark.operators.versions import claim_bucket, claim_history, extend_claim_history, merge_claim_versions
from rcmspark.sources.readers import read_table
from rcmspark.sources.schemas import RAW_CLAIMS_WITH_REMARKS
from rcmspark.sources.sinks import materialize, table_exists, table_location

# Partition column and default bucket count of a mergeable staged-claims table.
BUCKET = "claim_bucket"
DEFAULT_BUCKETS = 64


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim: versions seen, update-time range and whether the status changed."""
    return history(read_table(spark, data_dir, "raw_claims", RAW_CLAIMS_WITH_REMARKS))


def _by_bucket(rows: DataFrame) -> DataFrame:
    """``rows`` gathered by bucket before a write, so that each task writes few buckets.

    Adaptive execution splits a bucket above its advisory partition size over
    several tasks, so the number of files follows the data, not tasks times buckets.
    """
    return rows.hint("rebalance", F.col(BUCKET))


def write_staged_claims(staged: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write staged claims partitioned by claim bucket, replacing the table."""
    rows = _by_bucket(staged.withColumn(BUCKET, claim_bucket(buckets)))
    rows.write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def merge_into_staged_claims(spark: SparkSession, path: str, batch_raw: DataFrame, *,
                             buckets: int = DEFAULT_BUCKETS, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge raw claim versions into the bucketed staged table at ``path``; return the table.

    Only the buckets that the batch touches are read (a semi join on the
    partition column, which Spark prunes at run time) and rewritten (a
    dynamic partition overwrite); the merged buckets are checkpointed first,
    so no partition is overwritten while it is being read. Merging the same
    batch again leaves the table as it is.
    """
    return _merge_buckets(spark, path, batch_raw, lambda current, batch: merge_claim_versions(current, batch, run_ts), buckets)


def _merge_buckets(spark: SparkSession, path: str, batch_raw: DataFrame,
                   merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int) -> DataFrame:
    """Replace the buckets that a batch touches by ``merge(their rows, batch)``; return the whole table."""
    batch = batch_raw.where(F.col("claim_id").isNotNull())
    touched = batch.select(claim_bucket(buckets).alias(BUCKET)).distinct()
    stored = spark.read.parquet(path)
    current = stored.join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)
    merged = merge(current, batch).withColumn(BUCKET, claim_bucket(buckets))
    rows = _by_bucket(materialize(merged))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    return spark.read.parquet(path).drop(BUCKET)


def upsert_staged_claims(spark: SparkSession, data_dir: str, *, cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                         root: str | None = None, run_ts: dt.datetime | None = None,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Stage the versions updated before ``cutoff``, then merge the later versions in.

    The first load is written as the bucketed table ``staged_claims_upsert``;
    the later versions are merged into it bucket by bucket. The result equals
    staging over all versions, apart from load stamps.
    """
    raw = read_table(spark, data_dir, "raw_claims")
    first = raw.where(F.col("updated_at").isNull() | (F.col("updated_at") < F.lit(cutoff)))
    batch = raw.where(F.col("updated_at") >= F.lit(cutoff))
    ts = run_ts or default_run_ts()
    path = table_location(spark, "staged_claims_upsert", root, scope=data_dir)
    write_staged_claims(staging.stage_claims(first, ts), path, buckets)
    merged = merge_into_staged_claims(spark, path, batch, buckets=buckets, run_ts=ts + dt.timedelta(days=1))
    return merged.drop("_loaded_at")


def add_to_claim_history(spark: SparkSession, path: str, batch_raw: DataFrame, *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add raw claim versions to the history table at ``path``, making it if it is missing; return the table.

    Only the buckets of the batch's claims are rewritten. Versions that arrive late
    take their place between those already known, and a repeated load changes nothing.
    ``buckets`` must stay the same for one table.
    """
    if not table_exists(spark, path):
        write_staged_claims(claim_history(staging.typed_claims(batch_raw)), path, buckets)
        return spark.read.parquet(path).drop(BUCKET)
    return _merge_buckets(spark, path, batch_raw, extend_claim_history, buckets)


def snapshot_claims(spark: SparkSession, data_dir: str, *, loaded_until: dt.datetime = dt.datetime(2024, 7, 1),
                    root: str | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The dated history of every claim, kept as table ``claim_history``.

    The first load brings the versions created before ``loaded_until``, the second
    the rest, among them corrections older than versions already stored. Later runs
    over the same folder add what is new.
    """
    raw = read_table(spark, data_dir, "raw_claims")
    path = table_location(spark, "claim_history", root, scope=data_dir)
    later = F.col("created_at") >= F.lit(loaded_until)
    add_to_claim_history(spark, path, raw.where(~later), buckets=buckets)
    return add_to_claim_history(spark, path, raw.where(later), buckets=buckets)
