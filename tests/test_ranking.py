"""Ranking within groups matches a plain window, with a hot group split across tasks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rcmspark.operators.ranking import rank_within


def test_rank_within_matches_window(spark):
    # Made-up rows: group "hot" holds most rows, ties on value, a NULL group and NULL values.
    rows = [("hot" if i % 10 else ("cold" if i % 20 else None), (i * 37) % 50 if i % 7 else None, f"k{i:04d}")
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    for dense in (False, True):
        got = rank_within(df, ["g"], order, "r", dense=dense, partitions=16)
        fn = F.dense_rank() if dense else F.row_number()
        want = df.withColumn("r", fn.over(Window.partitionBy("g").orderBy(*order)).cast("int"))
        assert sorted(map(tuple, got.select("g", "v", "k", "r").collect()), key=str) == sorted(
            map(tuple, want.select("g", "v", "k", "r").collect()), key=str
        )
    dense_ties = rank_within(df.select("g", "v"), ["g"], [F.col("v").desc_nulls_last()], "r", dense=True, partitions=16)
    want = df.select("g", "v").withColumn(
        "r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).cast("int")
    )
    assert sorted(map(tuple, dense_ties.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_hot_group_spans_many_slices(spark):
    # Made-up rows: one group holds nine tenths of them.
    rows = [("hot" if i % 10 else f"g{i % 7}", i, f"k{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    sliced = df.repartitionByRange(16, F.col("g"), F.col("v").desc(), F.col("k")).select(
        "g", F.spark_partition_id().alias("p")
    )
    slices = sliced.where("g = 'hot'").select("p").distinct().count()
    assert slices > 8
