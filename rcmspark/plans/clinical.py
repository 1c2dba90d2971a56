"""Clinical-operations jobs over therapy episodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rcmspark.config import DEFAULTS
from rcmspark.operators import clinical as ops
from rcmspark.plans import inputs
from rcmspark.sources.sinks import write_table

YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2024, 12, 31)


def stage_therapies(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Staged therapy episodes, written as table ``stage_therapies``."""
    return write_table(inputs.therapies(spark, data_dir), "stage_therapies", root=root, scope=data_dir)


def _episodes(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return ops.episodes(inputs.therapies(spark, data_dir), as_of)


def patient_census_daily(spark: SparkSession, data_dir: str, *, first: dt.date = YEAR_START,
                         last: dt.date = YEAR_END, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Distinct patients on therapy on each day of the range."""
    return ops.patient_census_daily(_episodes(spark, data_dir, as_of), first, last)


def census_by_therapy_type(spark: SparkSession, data_dir: str, *, first: dt.date = YEAR_START,
                           last: dt.date = YEAR_END, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Distinct patients per therapy type on each day of the range."""
    return ops.census_by_therapy_type(_episodes(spark, data_dir, as_of), first, last)


def therapy_days(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Therapy days per patient and type, overlapping episodes counted once."""
    return ops.therapy_days(_episodes(spark, data_dir, as_of))


def merged_therapy_spells(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Each patient's overlapping or touching episodes merged into spells."""
    return ops.merged_therapy_spells(_episodes(spark, data_dir, as_of))


def active_patients_month_end(spark: SparkSession, data_dir: str, *, first: dt.date = dt.date(2022, 1, 31),
                              last: dt.date = YEAR_END, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Patients on therapy at each month end, split into new and continuing."""
    return ops.active_patients_month_end(_episodes(spark, data_dir, as_of), first, last)


def overlapping_episodes(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Pairs of a patient's episodes that overlap in time."""
    return ops.overlapping_episodes(_episodes(spark, data_dir, as_of))


def claims_per_therapy_day(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Billed amount per therapy day for each patient on therapy."""
    return ops.claims_per_therapy_day(_episodes(spark, data_dir, as_of), inputs.claims(spark, data_dir))


def therapy_episode_gaps(spark: SparkSession, data_dir: str, *, min_gap_days: int = 30,
                         as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Gaps of more than ``min_gap_days`` between a patient's therapy spells, for readmission review."""
    return ops.therapy_episode_gaps(_episodes(spark, data_dir, as_of), min_gap_days)


def therapy_billing_gaps(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Days of each therapy episode against the days billed for it."""
    return ops.therapy_billing_gaps(_episodes(spark, data_dir, as_of), inputs.per_diems(spark, data_dir), as_of)


def therapy_persistence(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Share of therapy episodes still running after each number of days, per therapy type."""
    return ops.therapy_persistence(inputs.therapies(spark, data_dir), as_of)
