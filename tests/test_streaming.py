"""Streams survive a stop and restart and end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rcmspark.operators import cash, staging
from rcmspark.operators.denials import denial_summary
from rcmspark.sources.readers import read_table
from rcmspark.streaming import cash_stream, claims_stream, denials_stream
from tests.compare import normalise


def split_files(df, folder, name, parts=4):
    """Write ``df`` as ``parts`` Parquet files named in an order unrelated to their content."""
    os.makedirs(folder, exist_ok=True)
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"{name}-{(p * 7) % parts}.parquet")
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return normalise(tuple(r) for r in df.select(*cols).collect())


def test_claims_stream_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_claims")
    src = tempfile.mkdtemp(prefix="claims-src-")
    root = tempfile.mkdtemp(prefix="claims-stream-")
    early = raw.where(F.col("updated_at") >= "2024-03-01")
    late = raw.where((F.col("updated_at") < "2024-03-01") | F.col("updated_at").isNull())
    split_files(early, os.path.join(src, "a"), "raw_claims", 2)
    glob = os.path.join(src, "*", "raw_claims*.parquet")
    q, sink = claims_stream.start(spark, glob, root=root)
    q.awaitTermination()
    # Late, older versions and a repeat of an already seen file arrive after a restart.
    split_files(late, os.path.join(src, "b"), "raw_claims", 3)
    split_files(early.limit(50), os.path.join(src, "c"), "raw_claims", 1)
    q, sink = claims_stream.start(spark, glob, root=root)
    q.awaitTermination()
    schema = claims_stream.current_versions(spark.createDataFrame([], raw.schema)).schema
    got = claims_stream.current_claims(spark, sink, schema)
    want = staging.stage_claims(raw)
    cols = claims_stream.CURRENT_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


def test_cash_stream_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "payments")
    src = tempfile.mkdtemp(prefix="pay-src-")
    root = tempfile.mkdtemp(prefix="pay-stream-")
    split_files(raw, os.path.join(src, "a"), "payments", 3)
    glob = os.path.join(src, "*", "payments*.parquet")
    q, sink = cash_stream.start(spark, glob, root=root)
    q.awaitTermination()
    # Repeated postings arrive again after a restart; they must count once.
    split_files(raw.limit(200), os.path.join(src, "b"), "payments", 2)
    q, sink = cash_stream.start(spark, glob, root=root)
    q.awaitTermination()
    got = cash_stream.current_postings(spark, sink)
    want = cash.cash_postings_daily(staging.stage_payments(raw))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_denial_stream_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_denials")
    claims = staging.stage_claims(read_table(spark, small_dir, "raw_claims"))
    src = tempfile.mkdtemp(prefix="den-src-")
    root = tempfile.mkdtemp(prefix="den-stream-")
    half = F.pmod(F.xxhash64("denial_id", "created_at"), F.lit(2))
    glob = os.path.join(src, "*", "raw_denials*.parquet")
    split_files(raw.where(half == 0), os.path.join(src, "a"), "raw_denials", 2)
    q, sink = denials_stream.start(spark, glob, root=root)
    q.awaitTermination()
    # The other half, some of it late for its denial month, arrives after a restart.
    split_files(raw.where(half == 1), os.path.join(src, "b"), "raw_denials", 2)
    q, sink = denials_stream.start(spark, glob, root=root)
    q.awaitTermination()
    for days in (90, 30, 400):
        got = denials_stream.summary_from_sink(spark, sink, claims, denials_stream.DEFAULTS.as_of, days)
        want = denial_summary(staging.stage_denials(raw), claims, lookback_days=days)
        cols = [c for c in want.columns if c != "refreshed_at"]
        assert _rows(got, cols) == _rows(want, cols)


def test_denial_stream_with_a_longer_lookback_in_the_same_root(spark, small_dir):
    root = tempfile.mkdtemp(prefix="den-lookback-")
    claims = staging.stage_claims(read_table(spark, small_dir, "raw_claims"))
    denials = staging.stage_denials(read_table(spark, small_dir, "raw_denials"))
    for days in (30, 90):
        got = denials_stream.stream_denial_summary(spark, small_dir, lookback_days=days, root=root)
        want = denial_summary(denials, claims, lookback_days=days)
        assert _rows(got, got.columns) == _rows(want, got.columns)


def test_files_that_have_arrived_share_a_batch(spark, small_dir):
    for module, table in ((claims_stream, "raw_claims"), (cash_stream, "payments"), (denials_stream, "raw_denials")):
        src, root = tempfile.mkdtemp(prefix="many-src-"), tempfile.mkdtemp(prefix="many-stream-")
        split_files(read_table(spark, small_dir, table).limit(200), src, table, 4)
        q, sink = module.start(spark, os.path.join(src, f"{table}*.parquet"), root=root)
        q.awaitTermination()
        assert os.listdir(sink) == ["micro_batch=0"]


def test_claims_stream_keeps_no_state_per_claim(spark, small_dir):
    root = tempfile.mkdtemp(prefix="claims-state-")
    query, sink = claims_stream.start(spark, os.path.join(small_dir, "raw_claims*.parquet"), root=root)
    query.awaitTermination()
    assert "state" not in os.listdir(os.path.join(os.path.dirname(sink), "checkpoint"))


def test_cash_stream_replays_a_batch_once(spark, small_dir):
    raw = read_table(spark, small_dir, "payments")
    src, root = tempfile.mkdtemp(prefix="replay-src-"), tempfile.mkdtemp(prefix="replay-stream-")
    glob = os.path.join(src, "payments*.parquet")
    split_files(raw, src, "payments", 3)
    q, sink = cash_stream.start(spark, glob, root=root, max_files_per_trigger=1)
    q.awaitTermination()
    # Without its commit, the last batch counts as cut off and runs again.
    commits = os.path.join(os.path.dirname(sink), "checkpoint", "commits")
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(commits, name))
    q, sink = cash_stream.start(spark, glob, root=root, max_files_per_trigger=1)
    q.awaitTermination()
    got, want = cash_stream.current_postings(spark, sink), cash.cash_postings_daily(staging.stage_payments(raw))
    assert _rows(got, want.columns) == _rows(want, want.columns)
