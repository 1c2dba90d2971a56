"""Checkpoint and sink locations, and micro-batch changelog tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "micro_batch"
# Version of the checkpoint and sink layout; a change to a stream's state or sink schema bumps
# it, so that a new layout never resumes a checkpoint written by an older one.
LAYOUT_VERSION = 3


def stream_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder for checkpoints and sinks: the caller's, else the session's checkpoint folder."""
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/rcm_streams"


def stream_paths(spark: SparkSession, name: str, source: str, root: str | None = None) -> tuple[str, str]:
    """(checkpoint, sink) folders of stream ``name`` reading ``source``.

    The folders are keyed by the source path and the layout version, so a
    rerun over the same source resumes its checkpoint, and a different source
    or an older layout never mixes into it.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = f"{stream_root(spark, root)}/{name}-v{LAYOUT_VERSION}-{tag}"
    return f"{base}/checkpoint", f"{base}/sink"


def read_files(spark: SparkSession, source_glob: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream of the Parquet files matching ``source_glob``.

    A micro-batch takes every file that has arrived, since each one costs a
    round of planning, jobs and commits however little it reads; ``max_files``
    makes them smaller.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source_glob)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder of the changelog, replacing a replayed one."""
    df.write.mode("overwrite").parquet(f"{sink}/{BATCH_COL}={batch_id}")


def read_changelog(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All micro-batches written so far, with their batch id (empty before the first batch)."""
    try:
        return spark.read.schema(schema).option("basePath", sink).parquet(f"{sink}/{BATCH_COL}=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def max_struct(cols: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in cols]))
