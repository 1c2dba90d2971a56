"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

``run(spark, data_dir)`` applies the stages in order to ``documents.parquet``.
Each stage's result is stored in the session's shared folder and read back, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from rcmspark.sources.sinks import table_root


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from the labelled ones rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicate texts."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with the digest of what they decode to.

    The ids are stored before they are decoded, so that a task runs one Python worker at a time.
    """
    ranks = bpe.read_ranks()
    path = f"{table_root(spark)}/token_ids/{uuid.uuid4().hex}"
    bpe.encode(docs, ranks).write.parquet(path)
    return bpe.decode(spark.read.parquet(path), ranks).select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed),
    ("token encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus; the stored stages stay for inspection until the shared folder is cleared."""
    root = f"{table_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
