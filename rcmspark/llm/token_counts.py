"""Token counts of the documents in flat token files without an index.

A token file is a run of unsigned integers in which an identifier ends each
document. Files are cut into blocks, each task reads only its own blocks, and a
vectorised search finds the identifiers of each. A prefix scan over one small row
per block numbers the documents and joins those that cross a boundary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcmspark.sources.sinks import materialize

BLOCK_TOKENS = 1 << 21
#: Blocks that a task reads one after another once all cores have work.
TASK_BLOCKS = 16


def _opened(path: str) -> pa.NativeFile:
    """Open a file by the full path, with its scheme, that Spark lists."""
    scheme, host, name = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL).groups()
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file(name)
    store, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/")
    return store.open_input_file(root.rstrip("/") + name)


def _opens(path: str) -> bool:
    try:
        _opened(path).close()
    except (OSError, ValueError, ImportError):
        return False
    return True


def token_counts(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, doc_no, first_token, n_tokens, path`` of every document in the files under ``path``.

    ``dtype`` is the numpy type of a token. The identifier itself is not
    counted; two in a row hold an empty document, and tokens after the last one
    form a document of their own. Empty files have none. A file that ends within
    a token raises an error. Files can have any size; only in a store that
    pyarrow cannot open does Spark read each one whole, up to 2 GB.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    block = F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block")
    listed = files.select("path", block)
    some = files.select("path").first()
    if some is None or _opens(some["path"]):
        n_blocks, cores = listed.count(), spark.sparkContext.defaultParallelism
        blocks = listed.repartition(max(1, min(n_blocks, max(cores, n_blocks // TASK_BLOCKS))))
    else:
        blocks = files.select("path", "content", block).select("path", "block", F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})").alias("tokens"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                if "tokens" in batch.schema.names:
                    data = row["tokens"][0].as_buffer()
                else:
                    with _opened(row["path"][0].as_py()) as file:
                        file.seek(row["block"][0].as_py() * size)
                        data = file.read_buffer(size)
                tokens = np.frombuffer(data, dtype)
                ends = pa.array([np.flatnonzero(tokens == end_id)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([row["path"], row["block"], pa.array([len(tokens)], pa.int64()), ends], names=["path", "block", "n", "ends"])

    # An end is a place in the file; a file's last block gets one more after unfinished tokens.
    start = F.col("block") * block_tokens
    found = blocks.mapInArrow(search, "path string, block long, n long, ends array<long>")
    found = materialize(found.select("path", "block", (start + F.col("n")).alias("stop"), F.transform("ends", lambda e: e + start).alias("ends")))
    # Only one small row per block passes through the scan, which takes a whole file in order.
    marks = found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select(
        "path", "block", F.lead("block").over(order).isNull().alias("final"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs"), F.coalesce(F.max("end").over(before), F.lit(-1)).alias("last"),
    )
    scanned = found.join(marks, ["path", "block"])
    latest = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("last"))
    closed = F.when(F.col("final") & (latest < F.col("stop") - 1), F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    each = scanned.select("path", "docs", "last", closed.alias("ends")).select("path", "docs", "last", "ends", F.posexplode("ends").alias("i", "end"))
    first = F.when(F.col("i") == 0, F.col("last")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    name = F.element_at(F.split("path", "/"), -1).alias("file")
    return each.select(name, (F.col("docs") + F.col("i")).alias("doc_no"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"), "path")
