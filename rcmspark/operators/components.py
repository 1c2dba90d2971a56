"""Connected components of a distributed graph.

Alternates two steps until every vertex points at the smallest of its component:
each vertex links its larger neighbours to the smallest one, then its smaller
neighbours and itself to the smallest one. Edges stay in Spark, and each round
starts from a stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcmspark.sources.sinks import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each vertex ``u`` to the least vertex of its neighbourhood."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = around.where("v > u") if larger else around
    out = linked.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        out = out.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for each vertex of ``edges(u, v)`` but the smallest of each component.

    ``component`` is the smallest id that can be reached. Edges between a
    vertex and itself or with a null end are ignored.
    """
    now = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _settled(now):
        now = materialize(_star(_star(now, True), False))
    return now.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether each vertex has one smaller neighbour at most, which has none itself: the least of its component."""
    ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
