"""Scoring jobs: learned review priorities for open claims and open denials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rcmspark.operators import scoring as ops
from rcmspark.operators.denials import attach_claim_payer
from rcmspark.operators.aging import above_min_balance, with_claim_flags
from rcmspark.plans import inputs


def denial_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial probability of each open claim, learned from which staged claims were denied.

    Open claims are the staged claims that the aging counts as open
    receivables (balance above the floor, status not closed).
    """
    claims = inputs.claims(spark, data_dir)
    denials = inputs.denials(spark, data_dir)
    open_claims = with_claim_flags(above_min_balance(claims)).where("is_open_ar")
    return ops.denial_risk(claims, denials, open_claims)


def appeal_success_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overturn probability of each open denial, learned from decided appeals.

    Only the claims that denials name are staged, since only their payer is needed.
    """
    denials = inputs.denials(spark, data_dir)
    return ops.appeal_success(attach_claim_payer(denials, inputs.claims_for(spark, data_dir, denials)))
