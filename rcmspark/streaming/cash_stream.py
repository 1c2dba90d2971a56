"""Streaming daily cash postings per payer, kept current as postings arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from rcmspark.operators.staging import stage_payments
from rcmspark.sources.readers import table_path
from rcmspark.sources.schemas import PAYMENTS
from rcmspark.streaming.common import BATCH_COL, read_changelog, read_files, stream_paths, write_batch

SUM_TYPE = "decimal(24,2)"
KEYS = ["posted_date", "payer_id"]


def new_postings(batch: DataFrame, applied: DataFrame) -> DataFrame:
    """Staged postings of ``batch`` whose payment id is not among the ``applied`` ones, each id once."""
    staged = stage_payments(batch).select(*POSTING_SCHEMA.names[:-1])
    return staged.join(applied.select("payment_id"), "payment_id", "left_anti")


def daily_postings(postings: DataFrame) -> DataFrame:
    """What deduplicated postings add to the daily totals per payer.

    There is no watermark: a late posting still adds to its own day, as no day
    is ever closed.
    """
    amt = F.col("payment_amount")
    return postings.where(F.col("posted_date").isNotNull()).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(amt > 0, amt)).alias("gross"),
        F.sum(F.when(amt < 0, amt)).alias("rev"),
    )


POSTING_SCHEMA = StructType(
    [
        StructField("payment_id", StringType()),
        StructField("posted_date", DateType()),
        StructField("payer_id", StringType()),
        StructField("payment_amount", DecimalType(12, 2)),
        StructField(BATCH_COL, LongType()),
    ]
)
SINK_SCHEMA = StructType(
    [
        StructField("posted_date", DateType()),
        StructField("payer_id", StringType()),
        StructField("payments", LongType()),
        StructField("gross", DecimalType(22, 2)),
        StructField("rev", DecimalType(22, 2)),
        StructField(BATCH_COL, LongType()),
    ]
)


def current_postings(spark: SparkSession, sink: str) -> DataFrame:
    """The daily postings table: what all micro-batches add to each (day, payer) row."""
    zero = F.lit(0).cast(SUM_TYPE)
    added = read_changelog(spark, sink, SINK_SCHEMA).groupBy(*KEYS)
    cur = added.agg(F.sum("payments").alias("payments"), F.sum("gross").alias("gross"), F.sum("rev").alias("rev"))
    gross = F.coalesce(F.col("gross").cast(SUM_TYPE), zero)
    rev = F.coalesce(F.col("rev").cast(SUM_TYPE), zero)
    return cur.select(
        *KEYS, "payments", gross.alias("gross_posted"), rev.alias("reversals"),
        (gross + rev).cast(SUM_TYPE).alias("net_posted"),
    )


def start(spark: SparkSession, source_glob: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
          available_now: bool = True):
    """Start the stream from Parquet files matching ``source_glob``; returns (query, sink).

    The postings applied so far are stored beside the checkpoint, one folder
    per micro-batch, so a posting repeated in any later batch counts once. A
    replayed batch looks only at earlier ones and replaces its own folders.
    """
    checkpoint, sink = stream_paths(spark, "cash_postings", source_glob, root)
    stream = read_files(spark, source_glob, PAYMENTS, max_files_per_trigger)

    applied = f"{checkpoint}-postings"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        earlier = read_changelog(batch.sparkSession, applied, POSTING_SCHEMA).where(F.col(BATCH_COL) < batch_id)
        write_batch(new_postings(batch, earlier), applied, batch_id)
        stored = read_changelog(batch.sparkSession, applied, POSTING_SCHEMA).where(F.col(BATCH_COL) == batch_id)
        write_batch(daily_postings(stored), sink, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink


def stream_cash_postings(spark: SparkSession, data_dir: str, *, root: str | None = None,
                         timeout: dt.timedelta | None = None) -> DataFrame:
    """Stream the payment postings of ``data_dir``; return the daily postings table."""
    source = table_path(data_dir, "payments").replace(".parquet", "*.parquet")
    query, sink = start(spark, source, root=root)
    query.awaitTermination(timeout.total_seconds() if timeout else None)
    return current_postings(spark, sink)
