"""Streaming ingestion of raw claim files into a current-claims table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from rcmspark.operators.staging import STAGED_CLAIM_COLUMNS, latest_per_key, stage_claims, version_order
from rcmspark.sources.readers import table_path
from rcmspark.sources.schemas import RAW_CLAIMS
from rcmspark.streaming.common import BATCH_COL, read_changelog, read_files, stream_paths, write_batch

CURRENT_COLUMNS = [c for c in STAGED_CLAIM_COLUMNS if c != "_loaded_at"]


def current_versions(raw: DataFrame) -> DataFrame:
    """The winning version of each claim among the raw rows given."""
    return stage_claims(raw).select(*CURRENT_COLUMNS)


def start(spark: SparkSession, source_glob: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
          available_now: bool = True):
    """Start the stream from Parquet files matching ``source_glob``; returns (query, sink).

    Each micro-batch stores its own winner per claim, so it costs no more when
    many claims are known already and no state has to hold them all.
    """
    checkpoint, sink = stream_paths(spark, "stage_claims", source_glob, root)
    stream = read_files(spark, source_glob, RAW_CLAIMS, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_versions(batch), sink, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink


def current_claims(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The current-claims table: each claim's winner among the versions that the micro-batches stored.

    The staging order decides again, so a late, older version never replaces
    a newer one and a repeated version changes nothing.
    """
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    stored = read_changelog(spark, sink, full).select(*CURRENT_COLUMNS)
    return latest_per_key(stored, "claim_id", version_order(CURRENT_COLUMNS))


def stream_stage_claims(spark: SparkSession, data_dir: str, *, root: str | None = None,
                        timeout: dt.timedelta | None = None) -> DataFrame:
    """Ingest the raw claim files of ``data_dir`` as a stream; return the current-claims table."""
    source = table_path(data_dir, "raw_claims").replace(".parquet", "*.parquet")
    query, sink = start(spark, source, root=root)
    query.awaitTermination(timeout.total_seconds() if timeout else None)
    schema = current_versions(spark.createDataFrame([], RAW_CLAIMS)).schema
    return current_claims(spark, sink, schema)
