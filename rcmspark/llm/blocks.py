"""Documents in blocks that ask questions of the whole corpus.

A corpus-wide lookup that would shuffle a row per word or window is done per
block of documents instead: a block sends its distinct keys to buckets, packed
into one row per bucket; a bucket answers all blocks at once; and each block
meets its answers again. The texts move once, compressed. A key that fills the
corpus reaches its bucket once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
_CODEC = pa.Codec("zstd", compression_level=3)


def pack(*arrays: np.ndarray | bytes) -> bytes:
    """Several arrays as one compressed value."""
    parts = [x if isinstance(x, bytes) else np.ascontiguousarray(x).tobytes() for x in arrays]
    raw = np.array([len(parts), *map(len, parts)], np.int64).tobytes() + b"".join(parts)
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def unpack(value: bytes) -> list[bytes]:
    raw = _CODEC.decompress(value[8:], int.from_bytes(value[:8], "little"), asbytes=True)
    n = int.from_bytes(raw[:8], "little")
    ends = 8 * (n + 1) + np.cumsum([0, *np.frombuffer(raw, np.int64, n, 8)])
    return [raw[a:b] for a, b in zip(ends[:-1], ends[1:])]


def document_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``block, doc_id, body`` of each row, dealt by block, and the number of blocks; a null text is empty."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body = pa.array((pack(x.as_buffer().to_pybytes()) for x in batch["text"].cast(pa.large_binary())), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["block"], batch["doc_id"], body], names=["block", "doc_id", "body"])

    placed = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block"), "doc_id", "text")
    return placed.mapInArrow(packed, "block long, doc_id long, body binary").repartition(n, "block"), n


def texts_of(block: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """Ids and texts of a block, by id, null first, then text."""
    rows = [(x is not None, x or 0, unpack(y)[0]) for x, y in zip(block["doc_id"].to_pylist(), block["body"].to_pylist())]
    rows.sort()
    return [x if known else None for known, x, _ in rows], [y for _, _, y in rows]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and their offsets."""
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each bucket in ``buckets``, in order."""
    order = np.argsort(buckets, kind="stable")
    names, starts = np.unique(buckets[order], return_index=True)
    return zip(names.tolist(), np.split(order, starts[1:])) if len(order) else iter(())


ASKED = "bucket long, block long, payload binary"


def ask(blocks: DataFrame, question: Callable[[int, pa.Table], Iterator[tuple[int, bytes]]], answers: DataFrame | None = None) -> DataFrame:
    """Rows that blocks send to buckets: ``question(block, table[, answers])`` yields buckets and payloads."""

    def rows(block: int, found: Iterator[tuple[int, bytes]]) -> pa.Table:
        found = list(found)
        return pa.table([pa.array([b for b, _ in found], pa.int64()), pa.array([block] * len(found), pa.int64()), pa.array([p for _, p in found], pa.binary())], names=["bucket", "block", "payload"])

    if answers is None:
        return blocks.groupBy("block").applyInArrow(lambda t: rows(t["block"][0].as_py(), question(t["block"][0].as_py(), t)), ASKED)

    def met(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return rows(0, iter(()))
        block = texts["block"][0].as_py()
        return rows(block, question(block, texts, replies_of(replies)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(met, ASKED)


def answer(asked: DataFrame, reply: Callable[[list[int], list[bytes]], list[bytes]]) -> DataFrame:
    """``reply(blocks, payloads)`` of a bucket gives one payload per question, in order."""

    def answered(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        replies = reply(table["block"].to_pylist(), table["payload"].to_pylist())
        return table.set_column(2, "payload", pa.array(replies, pa.binary()))

    return asked.groupBy("bucket").applyInArrow(answered, ASKED)


def replies_of(replies: pa.Table) -> dict[int, bytes]:
    return dict(zip(replies["bucket"].to_pylist(), replies["payload"].to_pylist()))


def finish(blocks: DataFrame, answers: DataFrame, result: Callable[[pa.Table, dict[int, bytes]], pa.Table], schema: str, empty: pa.Table) -> DataFrame:
    """Let each block meet its answers: ``result(table, answers by bucket)`` gives its output rows."""

    def met(texts: pa.Table, replies: pa.Table) -> pa.Table:
        return result(texts, replies_of(replies)) if texts.num_rows else empty

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(met, schema)
