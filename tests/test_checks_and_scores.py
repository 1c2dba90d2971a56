"""Data checks on deliberately failing inputs, and held-out accuracy of the scores."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rcmspark.operators import quality, receivables
from rcmspark.plans import quality as quality_jobs
from rcmspark.plans import scoring


def mart(spark, rows):
    return spark.createDataFrame(
        [(p, Decimal(b) if b else None, Decimal(t) if t else None) for p, b, t in rows],
        "payer_id string, outstanding_balance decimal(24,2), payer_total_ar decimal(24,2)",
    )


def test_reconcile_tolerance(spark):
    # Made-up mart rows: payer A is off by exactly the tolerance, B by twice it, C has no total.
    df = mart(spark, [("A", "10.00", "10.01"), ("B", "10.00", "10.02"), ("C", "5.00", None), (None, "1.00", "1.00")])
    assert receivables.reconcile_buckets(df).first()["failure_count"] == 1
    failing = receivables.reconcile_failures(df).collect()
    assert [(r["payer_id"], r["variance"]) for r in failing] == [("B", Decimal("0.02"))]


def test_reconcile_empty_mart(spark):
    assert receivables.reconcile_buckets(mart(spark, [])).collect()[0]["failure_count"] == 0


def test_not_null_unique_accepted(spark):
    # Made-up staged rows with a NULL key, a repeated key and unaccepted spellings.
    df = spark.createDataFrame(
        [("1", "COMMERCIAL"), ("1", "COMMERCIAL\t"), (None, "commercial"), ("2", None), ("3", "")],
        "claim_id string, payer_type string",
    )
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_counts(df, "t", ["claim_id", "payer_type"]).collect()}
    assert nulls == {"claim_id": 1, "payer_type": 1}
    dups = [(r["key_value"], r["occurrences"]) for r in quality.duplicate_keys(df, "t", "claim_id").collect()]
    assert dups == [("1", 2)]
    bad = {r["value"]: r["occurrences"] for r in
           quality.unaccepted_values(df, "t", "payer_type", quality.ACCEPTED_PAYER_TYPES).collect()}
    assert bad == {"COMMERCIAL\t": 1, "commercial": 1, "": 1}


def test_mart_data_tests_shape(spark, small_dir, scratch):
    out = quality_jobs.mart_data_tests(spark, small_dir, root=scratch + "/tables")
    names = {r["test_name"] for r in out.collect()}
    assert "reconcile_ar_buckets" in names and "unique:stage_denials.denial_id" in names
    assert len(names) == 11 + 4 + 3 + 1
    with pytest.raises(quality_jobs.DataTestFailure):
        quality_jobs.mart_data_tests(spark, small_dir, root=scratch + "/tables", strict=True)


def test_scores_beat_chance_on_held_out_rows(spark, medium_dir):
    from rcmspark.operators import scoring as ops
    from rcmspark.operators.denials import attach_claim_payer
    from rcmspark.plans import inputs

    claims, denials = inputs.claims(spark, medium_dir), inputs.denials(spark, medium_dir)
    rows = ops.denial_training_set(claims, denials)
    assert ops.holdout_auc(rows, ops.CLAIM_CATEGORICAL, ops.CLAIM_NUMERIC, "denied", "claim_id") > 0.5
    scored = scoring.denial_risk_score(spark, medium_dir)
    assert scored.where("denial_probability < 0 or denial_probability > 1").count() == 0
    rows = ops.appeal_training_set(attach_claim_payer(denials, claims))
    assert ops.holdout_auc(rows, ops.DENIAL_CATEGORICAL, ops.DENIAL_NUMERIC, "overturned", "denial_id") > 0.5


def test_open_claims_without_a_denial_are_not_learned_from(spark, small_dir):
    from rcmspark.operators import scoring as ops
    from rcmspark.plans import inputs

    rows = ops.denial_training_set(inputs.claims(spark, small_dir), inputs.denials(spark, small_dir))
    assert rows.where("denied = 0").count() > 0
    assert rows.where("denied = 0 and is_open_ar").count() == 0


def test_denials_without_a_claim_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from rcmspark.operators.denials import spread_claim_key

    rows = spark.range(1000).select(F.col("id").alias("denial_id"), F.when(F.col("id") < 100, F.col("id").cast("string")).alias("claim_id"))
    keyed = rows.withColumn("k", spread_claim_key(rows)).repartition(8, "k").withColumn("p", F.spark_partition_id())
    sizes = [r["count"] for r in keyed.where("claim_id is null").groupBy("p").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 250


def test_distinct_patients_stay_within_five_percent(spark):
    rows = spark.range(300 * 3000).selectExpr("date'2024-01-01' as billed_date", "id % 300 as payer_id", "id as patient_id")
    worst = quality.approx_distinct_patients(rows).selectExpr("max(abs(approx_patients - 3000))").first()[0]
    assert worst <= 150


def test_staged_claims_are_read_once_for_all_checks(spark, small_dir):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        quality_jobs.check_unique(spark, small_dir).explain()
    assert "raw_claims" not in buf.getvalue()


def test_appeal_scores_stage_the_claims_once(spark, small_dir):
    scored = scoring.appeal_success_score(spark, small_dir)
    assert not any("raw_claims" in path for path in scored.inputFiles())
