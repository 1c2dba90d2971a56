"""Clinical operations: therapy episodes, spells, census and overlaps.

An episode covers its start date through its end date inclusive, or through
the as-of date while it is ongoing; one that ends before it starts covers
nothing. Interval work is done with start and end events: each covering
episode contributes +1 on its first day and -1 on the day after its last.
Events are summed per key and day before any window runs, so the rows a
window sorts per patient are bounded by the number of distinct event days,
however many episodes a patient holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcmspark.config import DEFAULTS
from rcmspark.functions.numeric import half_up_ratio

# Width in days of the time bins that pair overlapping episodes.
OVERLAP_BIN_DAYS = 32


def episodes(therapies: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Staged episodes with a start and a patient, with ``cover_end`` and ``covers``."""
    cover_end = F.coalesce(F.col("end_date"), F.lit(as_of))
    return (
        therapies.where(F.col("start_date").isNotNull() & F.col("patient_id").isNotNull())
        .withColumn("cover_end", cover_end)
        .withColumn("covers", F.col("cover_end") >= F.col("start_date"))
    )


def _event(day: Column, delta: int, opened: int) -> Column:
    return F.struct(day.alias("day"), F.lit(delta).alias("delta"), F.lit(opened).alias("opened"))


def _events(spans: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """+1 on each span's first day and -1 on the day after its last, summed per key and day.

    Both events come from one row, so the spans are read once.
    """
    both = F.array(_event(F.col(start), 1, 1), _event(F.date_add(F.col(end), 1), -1, 0))
    return (
        spans.select(*keys, F.inline(both))
        .groupBy(*keys, "day")
        .agg(F.sum("delta").alias("delta"), F.sum("opened").alias("opened"))
    )


def merge_spells(eps: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or touching covering episodes per ``keys`` into spells.

    Returns ``keys``, ``spell_start``, ``spell_end`` (last covered day) and
    ``episodes`` (episodes merged). Touching episodes cancel on the shared
    event day and so never close the spell.
    """
    covering = eps.where(F.col("covers"))
    ev = _events(covering, keys, "start_date", "cover_end")
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = ev.withColumn("active", F.sum("delta").over(w))
    flagged = active.withColumn(
        "opens_spell", ((F.col("active") - F.col("delta") == 0) & (F.col("active") > 0)).cast("int")
    ).withColumn("spell", F.sum("opens_spell").over(w))
    return flagged.groupBy(*keys, "spell").agg(
        F.min("day").alias("spell_start"),
        F.date_sub(F.max("day"), 1).alias("spell_end"),
        F.sum("opened").cast("bigint").alias("episodes"),
    ).drop("spell")


def _days(start: str, end: str) -> Column:
    return (F.datediff(F.col(end), F.col(start)) + 1).cast("int")


def daily_counts(spells: DataFrame, group: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Per group and day in [first, last], the number of spells covering the day (> 0 only).

    Spells are clipped to the range; summed events give segments of constant
    count, and only segments with a positive count are expanded into days, so
    the work is bounded by the groups times the days in the range.
    """
    clipped = spells.select(
        *group,
        F.greatest(F.col("spell_start"), F.lit(first)).alias("s"),
        F.least(F.col("spell_end"), F.lit(last)).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    ev = _events(clipped, group, "s", "e")
    w = Window.partitionBy(*group).orderBy("day")
    seg = ev.withColumn("count", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    seg = seg.withColumn("next_day", F.lead("day").over(w)).where(F.col("count") > 0)
    return seg.select(
        *group,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("census_date"),
        F.col("count").cast("bigint").alias("census"),
    )


def day_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("census_date"))


def patient_census_daily(eps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct patients on therapy on each day of the range, every day present."""
    per_day = daily_counts(merge_spells(eps, ["patient_id"]), [], first, last)
    cal = day_calendar(eps.sparkSession, first, last)
    return cal.join(per_day, "census_date", "left").select(
        "census_date", F.coalesce(F.col("census"), F.lit(0).cast("bigint")).alias("census")
    )


def census_by_therapy_type(eps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct patients per therapy type on each day of the range (census > 0 only)."""
    spells = merge_spells(eps, ["patient_id", "therapy_type"])
    return daily_counts(spells, ["therapy_type"], first, last).select("census_date", "therapy_type", "census")


def therapy_days(eps: DataFrame) -> DataFrame:
    """Per patient and type: episode rows, distinct covered days, first start, last day.

    The days come from the stretches between event days on which an episode is
    running. An episode that covers nothing has one event, which only counts it,
    so that the episodes are read and shuffled once.
    """
    keys = ["patient_id", "therapy_type"]
    covering = F.array(_event(F.col("start_date"), 1, 1), _event(F.date_add("cover_end", 1), -1, 0))
    listed = F.when(F.col("covers"), covering).otherwise(F.array(_event(F.col("start_date"), 0, 1)))
    per_day = eps.select(*keys, F.inline(listed)).groupBy(*keys, "day").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("opened")
    )
    w = Window.partitionBy(*keys).orderBy("day")
    stretches = per_day.select(
        *keys, "day", "opened",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.lead("day").over(w).alias("next_day"),
    )
    running = F.col("running") > 0
    return stretches.groupBy(*keys).agg(
        F.sum("opened").cast("bigint").alias("episodes"),
        F.sum(F.when(running, F.datediff("next_day", "day")).otherwise(0)).cast("bigint").alias("therapy_days"),
        F.min(F.when(F.col("opened") > 0, F.col("day"))).alias("first_start"),
        F.date_sub(F.max(F.when(running, F.col("next_day"))), 1).alias("last_day"),
    )


def merged_therapy_spells(eps: DataFrame) -> DataFrame:
    """Each patient's continuous spells across all therapy types."""
    spells = merge_spells(eps, ["patient_id"])
    return spells.select(
        "patient_id", "spell_start", "spell_end", _days("spell_start", "spell_end").alias("spell_days"), "episodes"
    )


def active_patients_month_end(eps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Patients on therapy on each month end of the range, split into new and continuing.

    Each spell lists the month ends it covers (at most one per month of the
    range), so a patient has at most one row per month end and the lag that
    finds the previous month end sorts a bounded number of rows per patient.
    """
    spells = merge_spells(eps, ["patient_id"])
    lo, hi = F.lit(first.replace(day=1)), F.lit(last.replace(day=1))
    months = F.sequence(
        F.greatest(F.trunc("spell_start", "month"), lo),
        F.least(F.trunc("spell_end", "month"), hi),
        F.expr("INTERVAL 1 MONTH"),
    )
    covered = (
        spells.where((F.trunc("spell_start", "month") <= hi) & (F.trunc("spell_end", "month") >= lo))
        .select("patient_id", "spell_start", "spell_end", F.explode(months).alias("m"))
        .withColumn("month_end", F.last_day("m"))
        .where(F.col("month_end").between(F.col("spell_start"), F.col("spell_end")))
        .select("patient_id", "month_end")
    )
    prev = F.lag("month_end").over(Window.partitionBy("patient_id").orderBy("month_end"))
    flagged = covered.withColumn(
        "is_new", F.coalesce(prev != F.last_day(F.add_months("month_end", -1)), F.lit(True))
    )
    per_month = flagged.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("is_new").alias("new_patients")
    )
    cal = eps.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    zero = F.lit(0).cast("bigint")
    return cal.join(per_month, "month_end", "left").select(
        "month_end",
        F.coalesce(F.col("active"), zero).alias("active"),
        F.coalesce(F.col("new_patients"), zero).alias("new_patients"),
    )


def overlapping_episodes(eps: DataFrame, bin_days: int = OVERLAP_BIN_DAYS) -> DataFrame:
    """Unordered pairs of a patient's episodes that share a covered day.

    Of two overlapping episodes, the one that starts later (or, on the same
    day, has the larger id) starts inside the other. Each episode is
    therefore listed once per time bin it covers and joined, on patient and
    bin, with the episodes starting in that bin: every overlapping pair meets
    exactly once, and only episodes starting near each other are compared,
    never all pairs of a patient.
    """
    covering = eps.where(F.col("covers")).select(
        "patient_id", "therapy_id", "therapy_type", "start_date", "cover_end"
    )
    epoch = F.lit(dt.date(1970, 1, 1))

    def bin_of(c: str) -> Column:
        return F.floor(F.datediff(F.col(c), epoch) / bin_days).cast("bigint")

    spans = covering.select(
        "patient_id",
        F.col("therapy_id").alias("a_id"),
        F.col("therapy_type").alias("a_type"),
        F.col("start_date").alias("a_start"),
        F.col("cover_end").alias("a_end"),
        F.explode(F.sequence(bin_of("start_date"), bin_of("cover_end"))).alias("bin"),
    )
    starts = covering.select(
        "patient_id",
        F.col("therapy_id").alias("b_id"),
        F.col("therapy_type").alias("b_type"),
        F.col("start_date").alias("b_start"),
        F.col("cover_end").alias("b_end"),
        bin_of("start_date").alias("bin"),
    )
    later = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))
    )
    pairs = spans.join(starts, ["patient_id", "bin"]).where(later & (F.col("b_start") <= F.col("a_end")))
    return pairs.select(
        "patient_id",
        F.least("a_id", "b_id").alias("first_therapy_id"),
        F.greatest("a_id", "b_id").alias("second_therapy_id"),
        (F.datediff(F.least("a_end", "b_end"), F.greatest("a_start", "b_start")) + 1).cast("int").alias("overlap_days"),
        F.coalesce(F.col("a_type") == F.col("b_type"), F.lit(False)).alias("same_type"),
    )


def claims_per_therapy_day(eps: DataFrame, claims: DataFrame) -> DataFrame:
    """Billed amount per distinct therapy day for each patient on therapy."""
    days = merge_spells(eps, ["patient_id"]).groupBy("patient_id").agg(
        F.sum(_days("spell_start", "spell_end")).cast("bigint").alias("therapy_days")
    )
    billed = claims.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.sum(F.coalesce(F.col("billed_amount"), F.lit(0))).alias("billed")
    )
    joined = days.where(F.col("therapy_days") > 0).join(billed, "patient_id", "left")
    b = F.coalesce(F.col("billed"), F.lit(0)).cast("decimal(24,2)")
    return joined.select(
        "patient_id",
        "therapy_days",
        b.alias("billed"),
        half_up_ratio(b, "therapy_days", out_type="decimal(24,2)").alias("billed_per_day"),
    )


def therapy_episode_gaps(eps: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Gaps longer than ``min_gap_days`` between a patient's consecutive therapy spells.

    The gap runs from the day after one spell ends to the day before the next
    starts. The lag runs over merged spells, which are few per patient
    whatever the number of episodes.
    """
    spells = merge_spells(eps, ["patient_id"])
    w = Window.partitionBy("patient_id").orderBy("spell_start")
    with_prev = spells.select("patient_id", "spell_start", F.lag("spell_end").over(w).alias("previous_end"))
    gaps = with_prev.where(F.col("previous_end").isNotNull()).select(
        "patient_id",
        "previous_end",
        F.col("spell_start").alias("next_start"),
        (F.datediff("spell_start", "previous_end") - 1).cast("int").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > min_gap_days)


def therapy_billing_gaps(eps: DataFrame, per_diems: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Covered, unbilled, wrongly billed and twice billed days of each therapy episode.

    Days from ``as_of`` on count nowhere. An episode and its billed stretches
    each give an event where they begin and end; between two event days nothing
    changes, so lengths of those stretches add up to every figure. The rows per
    episode are bounded by its distinct event days, however often it is billed.
    ``unbilled_amount`` takes the rate of the latest dated charge (the higher one
    on the same day); it is NULL without a dated rate.
    """
    end = F.lit(as_of - dt.timedelta(days=1))

    def event(day: Column, episode: int, billed: int) -> Column:
        return F.struct(day.alias("day"), F.lit(episode).alias("episode"), F.lit(billed).alias("billed"))

    def events(first: str, last: str, episode: int, billed: int) -> Column:
        until = F.least(F.col(last), end)
        both = F.array(event(F.col(first), episode, billed), event(F.date_add(until, 1), -episode, -billed))
        return F.inline(F.when(F.col(first) <= until, both))

    own = eps.where(F.col("covers") & (F.col("start_date") <= end))
    changes = (
        own.select("therapy_id", events("start_date", "cover_end", 1, 0))
        .unionByName(per_diems.where("from_date <= to_date and therapy_id is not null").select("therapy_id", events("from_date", "to_date", 0, 1)))
        .groupBy("therapy_id", "day").agg(F.sum("episode").alias("episode"), F.sum("billed").alias("billed"))
    )
    w = Window.partitionBy("therapy_id").orderBy("day")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = changes.select(
        "therapy_id", F.sum("episode").over(so_far).alias("episode"), F.sum("billed").over(so_far).alias("billed"),
        F.coalesce(F.datediff(F.lead("day").over(w), "day"), F.lit(0)).alias("days"),
    )

    def days(kind: Column) -> Column:
        return F.sum(F.when(kind, F.col("days")).otherwise(0)).cast("bigint")

    covered, billed = F.col("episode") > 0, F.col("billed")
    figures = stretches.groupBy("therapy_id").agg(
        days(covered).alias("covered_days"), days(covered & (billed == 0)).alias("unbilled_days"),
        days(~covered & (billed > 0)).alias("outside_days"), days(billed > 1).alias("double_billed_days"),
    )
    rated = F.when(F.col("from_date").isNotNull() & F.col("daily_rate").isNotNull(), F.struct("from_date", "daily_rate"))
    charged = per_diems.groupBy("therapy_id").agg(F.sum("units").alias("units"), F.max(rated)["daily_rate"].alias("rate"))
    joined = own.select("therapy_id", "patient_id").join(figures, "therapy_id").join(charged, "therapy_id", "left")
    return joined.select(
        "therapy_id", "patient_id", "covered_days", "unbilled_days", "outside_days", "double_billed_days",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("billed_units"),
        (F.col("unbilled_days").cast("decimal(11,0)") * F.col("rate")).cast("decimal(24,2)").alias("unbilled_amount"),
    )


def therapy_persistence(therapies: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Kaplan-Meier share of episodes still running after each length at which some ended, per therapy type.

    Episodes still running on ``as_of`` count as at risk up to their length so
    far. Windows run over one row per type and length in days.
    """
    day = F.lit(as_of)
    ongoing = F.col("end_date").isNull() | (F.col("end_date") > day)
    lengths = (
        therapies.where((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
        .select("therapy_type", (F.datediff(F.when(ongoing, day).otherwise(F.col("end_date")), "start_date") + 1).alias("days"), (~ongoing).alias("has_ended"))
        .groupBy("therapy_type", "days").agg(F.count(F.lit(1)).alias("episodes"), F.count_if("has_ended").alias("ended"))
    )
    longest_first = Window.partitionBy("therapy_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shortest_first = Window.partitionBy("therapy_type").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = lengths.select("therapy_type", "days", F.sum("episodes").over(longest_first).alias("at_risk"), "ended").where("ended > 0")
    stays = 1 - F.col("ended") / F.col("at_risk")
    # A product of shares is the exponential of their logarithms' sum; once a share is 0, it stays 0.
    share = F.when(F.min(stays).over(shortest_first) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(stays)).over(shortest_first)))
    return rows.select("therapy_type", F.col("days").cast("int").alias("days"), "at_risk", "ended", share.alias("share_remaining"))
