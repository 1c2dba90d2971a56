"""Ranking within groups that stays balanced when one group holds most rows.

A window partitioned by the group puts every row of a group in one task, so a
payer with a third of all claims would be sorted by a single task. Here the
rows are range-partitioned on the group and the sort keys together, which
lets Spark's sampled range bounds cut a large group across many partitions.
Each row is ranked inside its (group, partition) slice, and the slice's offset
(the rows, or distinct keys, of the group's earlier slices) is added. Slices
are contiguous ranges of the sort order, so the offsets table has at most one
row per partition plus one per group; Spark broadcasts it when it is small.
The slice of a row depends on the sampled range bounds and on how adaptive
execution coalesces partitions, so the sliced and locally ranked rows are
checkpointed once; the offsets and the final join both read that copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcmspark.sources.sinks import materialize


def rank_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str = "rank",
    *,
    dense: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under ``order``.

    ``dense=False`` gives ``row_number`` (ties broken arbitrarily, so the
    order should be total); ``dense=True`` gives ``dense_rank``. Rows with
    equal group and order values fall in one range partition, so dense ranks
    never split a tie. NULL group values form one group, as in ``groupBy``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    ranged = df.repartitionByRange(n, *keys, *order)
    if dense:
        sliced = ranged.withColumn("_slice", F.spark_partition_id())
        w = Window.partitionBy(*group, "_slice").orderBy(*order)
        local = materialize(sliced.withColumn("_local", F.dense_rank().over(w)))
        sizes = local.groupBy(*group, "_slice").agg(F.max("_local").alias("_size"), F.lit(0).alias("_first"))
    else:
        # Sorting inside each range partition keeps the partitioning, so a row's
        # position in its partition, minus that of its slice's first row, is its
        # rank inside the slice without a further shuffle.
        sliced = (
            ranged.sortWithinPartitions(*keys, *order)
            .withColumn("_slice", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id())
        )
        local = materialize(sliced)
        sizes = local.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(g).alias(f"_o_{g}") for g in group],
        F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        "_first",
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group] + [F.col("_slice") == F.col("_o_slice")],
    )
    joined = local.join(offsets, cond, "inner")
    local_rank = F.col("_local") if dense else F.col("_pos") - F.col("_first") + 1
    return joined.withColumn(name, (F.col("_offset") + local_rank).cast("int")).drop(
        "_slice", "_local", "_pos", "_first", "_offset", "_o_slice", *[f"_o_{g}" for g in group]
    )
