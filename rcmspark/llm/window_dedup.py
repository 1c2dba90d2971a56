"""Removal of word sequences that an earlier text already holds.

A first pass merges count-min sketches: each block of documents sends the cells
of its word windows' keys, and the part of the sketch that holds them returns an
estimate that is never too low. A second pass groups exactly the windows whose
estimate says that they are repeated, so none is lost. The sketch is spread over
buckets and grows with the corpus; nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import blocks as B
from rcmspark.llm import text as T

WORDS = 20
#: Words of the runs whose smallest hash is a window's key; neighbouring windows share keys.
KEY_WORDS = 8
#: Cells of each of a bucket's two sketch rows.
CELLS = 1 << 21


class Windows:
    """The word windows of a block of documents, in document order."""

    def __init__(self, table: pa.Table):
        self.ids, texts = B.texts_of(table)
        # A space after each text ends its last word.
        self.data, self.offsets = B.joined([t + b" " for t in texts])
        self.starts, self.ends, self.words = T.word_spans(self.data, self.offsets)
        hashes = T.word_hashes(self.data, self.starts, self.ends)
        inside, owner = T.window_owner(self.words, WORDS)
        self.at, self.owner = np.flatnonzero(inside), owner[inside]
        self.hashes = T.window_hashes(hashes, WORDS)[inside]
        self.spread = T.window_hashes(hashes, WORDS, 1)[inside]
        keys = T.window_hashes(hashes, KEY_WORDS)
        least, have = keys, 1
        while have < WORDS - KEY_WORDS + 1:
            step = min(have, WORDS - KEY_WORDS + 1 - have)
            least, have = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0], have + step
        self.keys, self.key_of = np.unique(least[self.at], return_inverse=True) if len(self.at) else (self.hashes, self.at)

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First places of the distinct chosen windows, and for each chosen window the number of its first place."""
        _, first, number = np.unique(self.hashes[chosen], return_index=True, return_inverse=True)
        return chosen[first], number


def _estimates(_: list[int], payloads: list[bytes]) -> list[bytes]:
    """For each key whether its estimated number of blocks is two or more."""
    keys = [np.frombuffer(B.unpack(p)[0], np.uint32) for p in payloads]
    rows = [np.zeros(CELLS, np.uint32) for _ in range(2)]
    for own in keys:
        for k, row in enumerate(rows):
            np.add.at(row, _cell(own, k), 1)
    return [B.pack(np.packbits(np.minimum(*(row[_cell(own, k)] for k, row in enumerate(rows))) > 1)) for own in keys]


def _cell(keys: np.ndarray, row: int) -> np.ndarray:
    return (T.mix(keys.astype(np.uint64) + np.uint64(row << 40)) % np.uint64(CELLS)).astype(np.int64)


def _bits(payload: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(B.unpack(payload)[0], np.uint8), count=n).astype(bool)


def _earlier(blocks: list[int], payloads: list[bytes]) -> list[bytes]:
    """For each window whether a smaller document of another block holds it."""
    parts = [B.unpack(p) for p in payloads]
    hashes = np.concatenate([np.frombuffer(h, np.uint64) for h, _ in parts])
    ids = np.concatenate([np.frombuffer(i, np.int64) for _, i in parts])
    order = np.lexsort((ids, hashes))  # stable, and questions come by block
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return [B.pack(np.packbits(x)) for x in np.split(later, np.cumsum([len(h) // 8 for h, _ in parts])[:-1])]


def drop_repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per input row, without the words of repeated windows.

    A word goes when one of the 20-word windows that cover it also starts
    earlier: in a document of smaller id, null being the smallest, or before it
    in the same one. Windows are judged on the input. The words that stay are
    joined by one space. Null texts have no words. Rows that share an id count
    in the order of their texts. Other columns are ignored.
    """
    blocks, n = B.document_blocks(docs)

    def chosen_windows(windows: Windows, answers: dict[int, bytes]) -> np.ndarray:
        repeated = np.zeros(len(windows.keys), bool)
        for bucket, rows in B.by_bucket(windows.keys % np.uint64(n)):
            repeated[rows] = _bits(answers[bucket], len(rows))
        return np.flatnonzero(repeated[windows.key_of]) if len(windows.at) else windows.at

    def sketch(_: int, table: pa.Table) -> Iterator[tuple[int, bytes]]:
        keys = Windows(table).keys
        for bucket, rows in B.by_bucket(keys % np.uint64(n)):
            yield bucket, B.pack((keys[rows] >> np.uint64(32)).astype(np.uint32))

    def candidates(_: int, table: pa.Table, answers: dict[int, bytes]) -> Iterator[tuple[int, bytes]]:
        windows = Windows(table)
        first, _number = windows.distinct(chosen_windows(windows, answers))
        # Null sorts before every id.
        ids = np.array([np.iinfo(np.int64).min if i is None else i for i in windows.ids], np.int64)
        for bucket, rows in B.by_bucket(windows.spread[first] % np.uint64(n)):
            yield bucket, B.pack(windows.hashes[first[rows]], ids[windows.owner[first[rows]]])

    def cleaned(table: pa.Table, answers: dict[int, bytes]) -> pa.Table:
        windows = Windows(table)
        asked = {b: p for b, p in answers.items() if b < n}
        chosen = chosen_windows(windows, {b - n: p for b, p in answers.items() if b >= n})
        first, number = windows.distinct(chosen)
        earlier = np.zeros(len(first), bool)
        for bucket, rows in B.by_bucket(windows.spread[first] % np.uint64(n)):
            earlier[rows] = _bits(asked[bucket], len(rows))
        gone = np.zeros(len(windows.at), bool)
        gone[chosen] = earlier[number]
        # Within the block every window after its first place goes, whatever its estimate.
        again = np.ones(len(windows.at), bool)
        again[np.unique(windows.hashes, return_index=True)[1]] = False
        removed = T.covered(windows.at[gone | again], WORDS, len(windows.starts))
        edge = np.zeros(len(windows.data) + 2, np.int8)
        edge[windows.starts[~removed]] += 1
        edge[windows.ends[~removed] + 1] -= 1
        keep = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
        data = np.where(np.isin(windows.data, np.frombuffer(T.SPACES.encode(), np.uint8)), np.uint8(32), windows.data)
        texts = [data[a:b][keep[a:b]].tobytes()[:-1].decode() for a, b in zip(windows.offsets[:-1], windows.offsets[1:])]
        total = np.concatenate([[0], np.cumsum(removed)])
        return pa.table([pa.array(windows.ids, pa.int64()), pa.array(np.diff(windows.words)), pa.array(np.diff(total[windows.words])), pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    estimates = B.answer(B.ask(blocks, sketch), _estimates)
    found = B.answer(B.ask(blocks, candidates, estimates), _earlier)
    both = found.unionByName(estimates.withColumn("bucket", F.col("bucket") + n))
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    return B.finish(blocks, both, cleaned, "doc_id long, n_words long, n_removed long, text string", empty)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to earlier ones, and the digest of the rest."""
    cleaned = drop_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
