"""Readers of the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rcmspark.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet extracts."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one extract, with its declared schema when the table is known."""
    reader = spark.read
    schema = schema or RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
