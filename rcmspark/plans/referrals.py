"""Referral jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rcmspark.config import DEFAULTS
from rcmspark.operators import referrals as ops
from rcmspark.plans import inputs
from rcmspark.sources.sinks import write_table


def stage_referrals(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Staged referrals, one per referral id, written as table ``stage_referrals``."""
    return write_table(inputs.referrals(spark, data_dir), "stage_referrals", root=root, scope=data_dir)


def referral_to_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals, starts and mean days to start per referral month."""
    return ops.referral_to_start(inputs.referrals(spark, data_dir))


def referral_conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start rate and median days to start per referral source."""
    return ops.referral_conversion_by_source(inputs.referrals(spark, data_dir))


def referral_backlog(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Referrals still waiting to start, aged in weeks."""
    return ops.referral_backlog(inputs.referrals(spark, data_dir), as_of)


def referral_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and cash of each started referral."""
    return ops.referral_to_cash(inputs.referrals(spark, data_dir), inputs.claims(spark, data_dir), inputs.payments(spark, data_dir))
