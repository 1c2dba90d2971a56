"""Streaming denial summary: the mart kept current as raw denials arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from rcmspark.config import DEFAULTS, default_run_ts
from rcmspark.operators.denials import denial_summary
from rcmspark.operators.staging import stage_denials
from rcmspark.plans import inputs
from rcmspark.sources.readers import table_path
from rcmspark.sources.schemas import RAW_DENIALS
from rcmspark.sources.sinks import write_table
from rcmspark.streaming.common import BATCH_COL, read_changelog, read_files, stream_paths, write_batch


def start(spark: SparkSession, source_glob: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
          available_now: bool = True):
    """Start the stream; returns (query, sink of staged denial rows).

    Each micro-batch is staged and written as its own changelog folder, whole:
    the lookback and the claims' payers belong to the summary, so a later run
    may choose others. Rows are never deduplicated, so a repeated denial counts
    as it does in the mart; a replayed batch replaces its own folder and is not
    counted twice.
    """
    checkpoint, sink = stream_paths(spark, "denial_summary", source_glob, root)
    stream = read_files(spark, source_glob, RAW_DENIALS, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(stage_denials(batch, default_run_ts()), sink, batch_id)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start(), sink


def summary_from_sink(spark: SparkSession, sink: str, claims: DataFrame, as_of: dt.date,
                      lookback_days: int = DEFAULTS.denial_lookback_days) -> DataFrame:
    """The denial summary over every denial stored so far, under the caller's parameters."""
    schema = stage_denials(spark.createDataFrame([], RAW_DENIALS), default_run_ts()).schema
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    rows = read_changelog(spark, sink, full).drop(BATCH_COL)
    return denial_summary(rows, claims, as_of=as_of, lookback_days=lookback_days)


def stream_denial_summary(spark: SparkSession, data_dir: str, *, as_of: dt.date = DEFAULTS.as_of,
                          lookback_days: int = DEFAULTS.denial_lookback_days, root: str | None = None,
                          timeout: dt.timedelta | None = None) -> DataFrame:
    """Stream the raw denials of ``data_dir`` against staged claims; return the summary table."""
    claims = write_table(
        inputs.claims(spark, data_dir), "stream_static_claims", root=root, scope=data_dir, view=False
    )
    source = table_path(data_dir, "raw_denials").replace(".parquet", "*.parquet")
    query, sink = start(spark, source, root=root)
    query.awaitTermination(timeout.total_seconds() if timeout else None)
    summary = summary_from_sink(spark, sink, claims, as_of, lookback_days)
    return write_table(summary, "denial_summary_streamed", root=root, scope=data_dir).drop("refreshed_at")
