"""Byte-level BPE over a corpus, encoding each distinct word once.

Texts are split into pre-tokens that keep their positions within a block of
documents. The distinct pre-tokens of all blocks are shuffled by word, each is
encoded once, and its ids return to the blocks that asked, where they are put
together by position. Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import blocks as B

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` per input row; null and empty texts have no ids. Other columns are ignored."""
    blocks, n = B.document_blocks(docs)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def words(block: int, table: pa.Table) -> Iterator[tuple[int, bytes]]:
        split, found = regex.compile(pattern), set()
        for text in B.texts_of(table)[1]:
            found.update(split.findall(text.decode()))
        buckets: dict[int, list[bytes]] = {}
        for word in sorted(w.encode() for w in found):
            buckets.setdefault(crc32(word) % n, []).append(word)
        for bucket, own in buckets.items():
            yield bucket, B.pack(np.array([len(w) for w in own], np.uint32), b"".join(own))

    def encoded(_: list[int], payloads: list[bytes]) -> list[bytes]:
        coder, known, out = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=sent.value, special_tokens={}), {}, []
        for payload in payloads:
            sizes, body = B.unpack(payload)
            ids = []
            for word in _cut(body, np.frombuffer(sizes, np.uint32)):
                if word not in known:
                    known[word] = np.array(coder._encode_single_piece(word), np.uint32).tobytes()
                ids.append(known[word])
            out.append(B.pack(sizes, body, np.array([len(x) for x in ids], np.uint32), b"".join(ids)))
        return out

    def put_together(table: pa.Table, answers: dict[int, bytes]) -> pa.Table:
        split, known = regex.compile(pattern), {}
        for payload in answers.values():
            sizes, body, lengths, ids = B.unpack(payload)
            known.update(zip((w.decode() for w in _cut(body, np.frombuffer(sizes, np.uint32))), _cut(ids, np.frombuffer(lengths, np.uint32))))
        doc_ids, texts = B.texts_of(table)
        ids = [b"".join(map(known.__getitem__, split.findall(text.decode()))) for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        return pa.table([pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))], names=["doc_id", "ids"])

    empty = pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})
    return B.finish(blocks, B.answer(B.ask(blocks, words), encoded), put_together, "doc_id long, ids array<int>", empty)


def _cut(body: bytes, sizes: np.ndarray) -> Iterator[bytes]:
    ends = np.cumsum(sizes, dtype=np.int64)
    return (body[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist()))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids stand for. An unknown id raises an error."""
    sent = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                body = [b"".join(map(table, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else b"" for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(body, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(joined, "doc_id long, ids array<int>, decoded binary")


def encoded_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """Number and digest of each document's ids, and the digest of what they decode to."""
    ranks = ranks or read_ranks()
    both = decode(encode(docs, ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
