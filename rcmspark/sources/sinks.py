"""Publishing DataFrames as views and as fully rebuilt tables.

Marts are replaced in full on every run. A written table is read back from
storage, which both serves the caller and cuts the lineage of the plan that
built it. Tables live under a root folder: the caller's, else the session's
``spark.checkpoint.dir`` (the shared folder a cluster names for durable job
output), else, in local mode only, the SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder that holds the tables this library writes."""
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = _warehouse(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/rcm_tables"


def _warehouse(master: str, folder: str) -> str:
    """The warehouse ``folder``, unless executors on other machines may not see it."""
    if not re.match(r"local(\[|$)", master) and re.match(r"file:|/", folder):
        raise ValueError(f"{folder} may be local to one machine: set spark.checkpoint.dir to a folder that all executors share")
    return folder


def _safe(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_./=-]*", name):
        raise ValueError(f"unsafe table name: {name!r}")
    return name


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(_safe(name))
    return df


def scope_folder(scope: str) -> str:
    """Folder name for tables built from one source: its base name and a short hash."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(scope.rstrip("/#")) or "data")
    return f"{base}-{hashlib.sha1(scope.encode()).hexdigest()[:10]}"


def write_table(
    df: DataFrame,
    name: str,
    *,
    root: str | None = None,
    scope: str | None = None,
    view: bool = True,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` in full and return it as read back from storage.

    ``scope`` (usually the source folder) keeps the tables built from
    different sources, or by different runs such as the nightly refresh,
    in separate folders. The write is an overwrite of the whole table
    folder, so the caller must never pass a DataFrame that reads the same
    table.
    """
    spark = df.sparkSession
    base = table_root(spark, root)
    if scope:
        base = f"{base}/{scope_folder(scope)}"
    path = f"{base}/{_safe(name)}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    if view:
        out.createOrReplaceTempView(name.replace("/", "_").replace(".", "_"))
    return out


def table_location(spark: SparkSession, name: str, root: str | None = None, scope: str | None = None) -> str:
    """Where :func:`write_table` puts table ``name``."""
    base = table_root(spark, root)
    if scope:
        base = f"{base}/{scope_folder(scope)}"
    return f"{base}/{_safe(name)}"


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once and return a DataFrame that reads the stored copy.

    Uses a reliable checkpoint in the session's checkpoint folder; when the
    session names none, writes a table under :func:`table_root` instead.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{table_root(spark)}/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished table lies at ``path``."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def publish_in_schema(df: DataFrame, schema: str, name: str, *, root: str | None = None) -> DataFrame:
    """Replace the catalog table ``schema.name`` in full and return it; a missing schema is created.

    Its files lie in a folder of their own under :func:`table_root`. Sessions that share
    the catalog find the table by name; one that read it before needs ``REFRESH TABLE``. Where the catalog ends with the session, as
    Spark's built-in one does, :func:`attach_schema` makes a later session find it.
    """
    spark = df.sparkSession
    path = _schema_path(spark, schema, name, root)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(f"`{schema}`.`{name}`")
    return spark.table(f"`{schema}`.`{name}`")


def attach_schema(spark: SparkSession, schema: str, names: list[str], *, root: str | None = None) -> None:
    """Enter the published tables of ``schema`` in this session's catalog, unless they are there."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    for name in names:
        if not spark.catalog.tableExists(f"`{schema}`.`{name}`"):
            spark.catalog.createTable(f"`{schema}`.`{name}`", _schema_path(spark, schema, name, root), "parquet")


def _schema_path(spark: SparkSession, schema: str, name: str, root: str | None) -> str:
    return f"{table_root(spark, root)}/schemas/{_safe(schema)}/{_safe(name)}"
