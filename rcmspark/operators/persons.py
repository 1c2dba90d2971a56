"""One person id for patients who were registered more than once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.functions.text import normalize_code
from rcmspark.operators.components import components

#: Entered where the date of birth is not known.
UNKNOWN_BIRTH = dt.date(1900, 1, 1)


def patient_master_index(patients: DataFrame) -> DataFrame:
    """``patient_id, person_id, records``: the person behind each row and how many rows that person has.

    Rows match when their names hold the same words in any order and either the
    dates of birth agree, or they share a member number and one date is unknown.
    Chains of matches form a group, which is one person. If a group holds
    different dates, a date stands for a person, and rows without one stand alone.
    Rows without a name match nothing. Patient ids must be unique.

    Rows are linked through what they share and never compared pair by pair, so
    the number of links grows with the rows, however common a name is.
    """
    words = F.array_sort(F.array_remove(F.split(F.upper("patient_name"), r"(?U)[,\s]+"), ""))
    rows = patients.select(
        F.col("patient_id").cast("long").alias("id"), F.array_join(words, " ").alias("name"),
        F.nullif(F.col("date_of_birth"), F.lit(UNKNOWN_BIRTH)).alias("born"),
        *[F.nullif(normalize_code(c), F.lit("")).alias(c) for c in ("primary_insurance_id", "secondary_insurance_id")],
    )
    traits = F.array(
        F.concat(F.lit("born "), F.col("born").cast("string")),
        *[F.concat(F.lit("member "), c) for c in ("primary_insurance_id", "secondary_insurance_id")],
    )
    known = rows.where("name <> ''").select("id", "name", "born", F.explode(F.array_distinct(F.array_compact(traits))).alias("trait"))
    shared = known.groupBy("name", "trait").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.count("born").alias("dated"))
    # A member number links rows only through one without a date.
    shared = shared.where("n > 1 and (startswith(trait, 'born ') or dated < n)").select("name", "trait", "first")
    groups = components(known.join(shared, ["name", "trait"]).select(F.col("id").alias("u"), F.col("first").alias("v")))

    grouped = rows.select("id", "born").join(groups, "id", "left").select("id", "born", F.coalesce("component", "id").alias("group"))
    whole = Window.partitionBy("group")
    several = F.min("born").over(whole) < F.max("born").over(whole)
    alone = F.coalesce(F.col("born").cast("string"), F.col("id").cast("string"))
    person = Window.partitionBy("group", "part")
    return grouped.withColumn("part", F.when(several, alone)).select(
        F.col("id").cast("string").alias("patient_id"), F.min("id").over(person).cast("string").alias("person_id"),
        F.count(F.lit(1)).over(person).alias("records"),
    )
