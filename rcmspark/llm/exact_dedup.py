"""Exact deduplication of documents, safe for texts with very many copies.

Copies are merged in three steps that all compare the full text beside its
digest: within each input partition, then within each salted digest group, and
last among the winners of all salts. A text that fills a third of the table
reaches the last step as one row per salt. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcmspark.llm.text import SPACE_CLASS
from rcmspark.sources.sinks import materialize

SALTS = 64


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS, " ")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=digest, salts: int = SALTS) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among rows of equal normalised text. A null
    text counts as empty, and a null id is larger than any other; of rows that
    repeat the kept id, every one is marked as kept. Other columns are ignored,
    whatever their names. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("body")).withColumn("text_sha256", digest(F.col("body")))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    winners = salted.groupBy("text_sha256", "body").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    # One small row per digest; different texts of one digest are told apart below. They are stored
    # so that the join reads them without a step between, and Spark can split the copies of one text among tasks.
    texts = winners.groupBy("text_sha256").agg(F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.min("group_size").alias("group_size"))
    texts = materialize(texts)
    members = rows.select("doc_id", "text_sha256")
    out = members.join(texts.where("texts = 1").drop("texts"), "text_sha256")
    clash = texts.where("texts > 1").select("text_sha256")
    if not clash.isEmpty():
        odd = rows.join(clash, "text_sha256")
        groups = odd.groupBy("text_sha256", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        out = out.unionByName(odd.join(groups, ["text_sha256", "body"]).drop("body"))
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies, with the columns of ``docs``.

    Of equal texts the row with the smallest id stays; of rows equal in id and
    text, one stays.
    """
    kept = exact_groups(docs).where("kept").select(_id_key("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")).distinct()
    keys = docs.withColumns({"__id": _id_key("doc_id"), "__digest": digest(normalized(F.col("text")))})
    first = F.row_number().over(Window.partitionBy("__id", "__digest").orderBy(F.lit(0)))
    return keys.join(kept, ["__id", "__digest"], "left_semi").withColumn("__row", first).where("__row = 1").select(*docs.columns)


def _id_key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the equal document that stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
