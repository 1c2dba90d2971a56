"""One clean row per payer out of the spellings on its claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAPS = r"[ \t\n\x0B\f\r\u0085\u00A0\u2007\u2028\u2029\u202F]+"


def clean_name(c: str) -> Column:
    """Text with every run of spaces, tabs, line breaks and no-break spaces as one space, none at the ends; NULL if empty."""
    return F.nullif(F.trim(F.regexp_replace(c, _GAPS, " ")), F.lit(""))


def payer_dimension(claims: DataFrame) -> DataFrame:
    """``payer_id, payer_name, payer_type, claims``: the name and type that most of a payer's claims carry.

    Names that differ only in case or spacing are one name, written as most of its
    claims write it; ties go to the smallest text. Claims are counted per spelling
    first, so every later step handles a few rows per payer.
    """
    spelled = claims.where(F.col("payer_id").isNotNull()).groupBy("payer_id", "payer_name", "payer_type").agg(F.count(F.lit(1)).alias("n"))
    name, kind = clean_name("payer_name"), F.upper(clean_name("payer_type"))
    values = F.array(
        F.struct(F.lit("name").alias("field"), F.upper(name).alias("form"), name.alias("spelling")),
        F.struct(F.lit("type").alias("field"), kind.alias("form"), kind.alias("spelling")),
    )
    fields = spelled.select("payer_id", "n", F.inline(values)).groupBy("payer_id", "field", "form", "spelling").agg(F.sum("n").alias("n"))
    most = fields.groupBy("payer_id", "field", "form").agg(F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), F.col("spelling"))).alias("best"))

    def chosen(field: str) -> Column:
        known = (F.col("field") == field) & F.col("form").isNotNull()
        return F.min(F.when(known, F.struct((-F.col("n")).alias("order"), F.col("form"), F.col("best.spelling").alias("spelling"))))["spelling"]

    return most.groupBy("payer_id").agg(
        chosen("name").alias("payer_name"), chosen("type").alias("payer_type"), F.sum(F.when(F.col("field") == "name", F.col("n"))).cast("bigint").alias("claims")
    )
