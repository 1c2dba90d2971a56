"""The payer dimension, the dated claim history and published marts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from rcmspark.operators import payers, staging
from rcmspark.plans import refresh, versions
from rcmspark.sources.readers import read_table
from rcmspark.sources.schemas import RAW_CLAIMS
from rcmspark.sources.sinks import publish_in_schema
from tests.compare import normalise


def test_most_used_spelling_names_the_payer(spark):
    rows = [("1", " Acme\tHealth ", "ppo")] * 2 + [("1", "ACME HEALTH", "PPO ")] * 3 + [("1", "acme  health", "HMO"), ("1", "Zenith", None), ("1", "Zenith", "")]
    rows += [("2", "b", "X"), ("2", "a", "Y"), ("2", None, None), ("3", " ", None), (None, "x", "x")]
    got = payers.payer_dimension(spark.createDataFrame(rows, "payer_id string, payer_name string, payer_type string"))
    assert {tuple(r) for r in got.collect()} == {("1", "ACME HEALTH", "PPO", 8), ("2", "a", "X", 3), ("3", None, None, 1)}


def version(claim: int, updated: int | None, status: str, created: int = 1) -> dict:
    return {"claim_id": claim, "claim_status_code": status, "created_at": dt.datetime(2024, 1, created), "updated_at": updated and dt.datetime(2024, 2, updated)}


def test_late_and_repeated_loads_give_the_same_history(spark):
    rows = [version(1, 5, "paid", 9), version(1, 2, "billed"), version(1, 2, "submitted", 3), version(1, None, "new"), version(2, 1, "paid"), version(2, 1, "paid"), version(3, 4, "void")]
    full = [tuple(r.get(c) for c in RAW_CLAIMS.names) for r in rows]
    day = lambda d: dt.datetime(2024, 2, d)
    want = {
        ("1", None, day(2), False, "NEW"), ("1", day(2), day(5), False, "SUBMITTED"), ("1", day(5), None, True, "PAID"),
        ("2", day(1), None, True, "PAID"), ("3", day(4), None, True, "VOID"),
    }
    for seed in range(2):
        path = f"{tempfile.mkdtemp(prefix='history-')}/claims"
        random.Random(seed).shuffle(full)
        for load in (full[:3], full[3:], full[1:4]):
            table = versions.add_to_claim_history(spark, path, spark.createDataFrame(load, RAW_CLAIMS), buckets=2)
        got = table.select("claim_id", "valid_from", "valid_to", "is_current", "claim_status_code").collect()
        assert len(got) == 5 and {tuple(r) for r in got} == want


def test_current_history_rows_are_the_staged_claims(spark, small_dir):
    history = versions.snapshot_claims(spark, small_dir, root=tempfile.mkdtemp(prefix="history-"))
    kept = [c for c in history.columns if c not in ("valid_from", "valid_to", "is_current")]
    staged = staging.stage_claims(read_table(spark, small_dir, "raw_claims"))
    assert normalise(map(tuple, history.where("is_current").select(*kept).collect())) == normalise(map(tuple, staged.select(*kept).collect()))


def test_published_tables_are_found_by_name_and_replaced(spark, small_dir):
    root = tempfile.mkdtemp(prefix="marts-")
    counts = {(r.schema_name, r.table_name): r.row_count for r in refresh.publish_marts(spark, small_dir, root=root).collect()}
    other = spark.newSession()
    assert counts == {(s, t): other.table(f"{s}.{t}").count() for s, jobs in refresh.MARTS.items() for t in jobs} and min(counts.values()) > 0
    publish_in_schema(spark.range(3), "mart_clinical", "referral_to_start", root=root)
    assert spark.newSession().table("mart_clinical.referral_to_start").count() == 3
    spark.sql("DROP TABLE mart_clinical.referral_to_start")  # as in a session that starts with an empty catalog
    refresh.attach_marts(spark, root=root)
    assert spark.table("mart_clinical.referral_to_start").count() == 3
