"""Version history and the incremental merge of staged claims."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rcmspark.operators import staging
from rcmspark.operators.versions import merge_claim_versions
from rcmspark.plans import versions
from rcmspark.sources.readers import read_table
from tests.compare import normalise

COLS = [c for c in staging.STAGED_CLAIM_COLUMNS if c != "_loaded_at"]


def rows(df):
    return normalise(tuple(r) for r in df.select(*COLS).collect())


def test_upsert_equals_full_staging(spark, small_dir):
    root = tempfile.mkdtemp(prefix="upsert-")
    merged = versions.upsert_staged_claims(spark, small_dir, root=root)
    want = staging.stage_claims(read_table(spark, small_dir, "raw_claims"))
    assert rows(merged) == rows(want)


def test_merging_the_same_batch_twice_changes_nothing(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_claims")
    cutoff = dt.datetime(2024, 7, 1)
    first = raw.where(F.col("updated_at").isNull() | (F.col("updated_at") < cutoff))
    batch = raw.where(F.col("updated_at") >= cutoff)
    stored = staging.stage_claims(first)
    once = merge_claim_versions(stored, batch)
    twice = merge_claim_versions(once, batch)
    full = normalise(tuple(r) for r in once.collect())
    assert full == normalise(tuple(r) for r in twice.collect())


def test_version_history(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_claims")
    hist = versions.claim_version_history(spark, small_dir)
    staged = staging.stage_claims(raw)
    assert hist.count() == staged.count()
    assert hist.where("version_count < 1").count() == 0
    joined = hist.join(staged.select("claim_id", "claim_status_code"), "claim_id")
    assert joined.where(~F.col("current_status").eqNullSafe(F.col("claim_status_code"))).count() == 0


def test_history_shuffles_twice_and_counts_null_as_a_status(spark, small_dir):
    one = read_table(spark, small_dir, "raw_claims").where("claim_id is not null").limit(1)
    status = next(c for c in one.columns if "status" in c)
    same = one.withColumn("updated_at", F.lit(dt.datetime(2030, 1, 1)))
    gone = same.withColumn(status, F.lit(None).cast(one.schema[status].dataType))
    assert [r["status_changed"] for r in versions.history(one.unionByName(same)).collect()] == [False]
    assert [r["status_changed"] for r in versions.history(one.unionByName(gone)).collect()] == [True]
    plan = versions.claim_version_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_bucketed_merge_is_repeatable(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_claims")
    cutoff = dt.datetime(2024, 7, 1)
    first = raw.where(F.col("updated_at").isNull() | (F.col("updated_at") < cutoff))
    batch = raw.where(F.col("updated_at") >= cutoff)
    path = tempfile.mkdtemp(prefix="bucketed-") + "/staged"
    versions.write_staged_claims(staging.stage_claims(first), path, buckets=8)
    once = rows(versions.merge_into_staged_claims(spark, path, batch, buckets=8))
    twice = rows(versions.merge_into_staged_claims(spark, path, batch, buckets=8))
    assert once == twice == rows(staging.stage_claims(raw))


def test_files_follow_the_buckets_not_the_tasks(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_claims")
    path = tempfile.mkdtemp(prefix="files-") + "/staged"
    spread = staging.stage_claims(raw).repartition(16)
    versions.write_staged_claims(spread, path, buckets=8)
    assert len(spark.read.parquet(path).inputFiles()) == 8
    versions.merge_into_staged_claims(spark, path, raw.repartition(16), buckets=8)
    assert len(spark.read.parquet(path).inputFiles()) == 8
