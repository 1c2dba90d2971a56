"""Removal of byte strings that occur more than once in a corpus.

Every long string holds an anchor, the 32-byte run with the smallest hash, so
equal strings meet once the texts around equal anchors do. A bucket lines its
texts up at their anchors and builds the collection's suffix order column by
column, from the right: each round reads the next column of a sequential
temporary file, inserts one symbol per text, and updates the order (the rows of
the Burrows-Wheeler transform) and the common prefixes of neighbours. A string
whose common prefix with a neighbour reaches the full length is repeated.

The strings around a very frequent anchor are cut into pieces of neighbours, and
the bytes that all strings of a piece cover choose its bucket. Equal strings lie in
equal places from their anchor, so they still meet, while the anchor's texts are
spread over many buckets.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import blocks as B
from rcmspark.llm import text as T

LENGTH = 400
ANCHOR = 32
#: Blocks that may hold an anchor before its strings are spread in pieces.
FREQUENT = 64
#: Neighbouring strings of a piece.
PIECE = 64
_SLICE = 1 << 20


class Strings:
    """The strings of ``LENGTH`` bytes of a block, each with the place of its anchor."""

    def __init__(self, table: pa.Table):
        self.ids, texts = B.texts_of(table)
        self.data, self.offsets = B.joined(texts)
        runs: list[np.ndarray] = []  # neighbouring strings with one anchor: its place and hash, first and last string
        for start, values in self._slices():
            hashes = T.window_hashes(values, ANCHOR)
            # The upper half of a hash above the place, so that the least is the leftmost of equal ones.
            ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
            anchors = (_sliding_least(ranked, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            at = np.arange(len(anchors))
            at = at[self.offsets[np.searchsorted(self.offsets, start + at, "right")] >= start + at + LENGTH]  # in one text
            new = np.flatnonzero(np.diff(anchors[at], prepend=-1))
            if len(new):
                anchors = anchors[at[new]]
                last = at[np.append(new[1:], len(at)) - 1]
                runs.append(np.stack([anchors + start, hashes[anchors].view(np.int64), at[new] + start, last + start]))
        anchor, keys, first, last = np.concatenate(runs, 1) if runs else np.zeros((4, 0), np.int64)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))  # a run may go on in the next slice
        self.anchor, self.first, self.last = anchor[new], first[new], last[np.append(new[1:], len(anchor)) - 1] if len(new) else last
        self.keys, self.key_of = np.unique(keys[new].view(np.uint64), return_inverse=True)
        self.twice = np.bincount(self.key_of, minlength=len(self.keys)) > 1

    def _slices(self) -> Iterator[tuple[int, np.ndarray]]:
        """Starts of slices and the values of the bytes that strings starting in each slice cover."""
        for start in range(0, len(self.data) - LENGTH + 1, _SLICE):
            yield start, T.byte_values(self.data[start : start + _SLICE + LENGTH - 1])

    def compared(self, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, first and last string and home of each run to compare, given 1 or, for a frequent anchor, 2 per key."""
        each = answer[self.key_of] if len(self.anchor) else answer
        runs, frequent = np.flatnonzero(each == 1), np.flatnonzero(each == 2)
        anchor, first, last = (x[frequent] for x in (self.anchor, self.first, self.last))
        low = (first - anchor) // PIECE
        count = (last - anchor) // PIECE - low + 1
        of = np.repeat(np.arange(len(count)), count)
        start = anchor[of] + (np.arange(len(of)) - (np.cumsum(count) - count)[of] + low[of]) * PIECE
        first, last = np.maximum(first[of], start), np.minimum(last[of], start + PIECE - 1)
        homes = np.zeros(len(of), np.uint64)
        for begin, values in self._slices() if len(of) else ():
            a, b = np.searchsorted(first, [begin, begin + _SLICE])
            if a < b:
                homes[a:b] = T.window_hashes(values, LENGTH - PIECE + 1)[start[a:b] + PIECE - 1 - begin]
        whole = self.anchor[runs], self.first[runs], self.last[runs], self.keys[self.key_of[runs]] if len(runs) else homes[:0]
        return tuple(np.concatenate(x) for x in zip(whole, (anchor[of], first, last, homes)))

    def contexts(self, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[list[tuple[int, bytes]], np.ndarray, np.ndarray]:
        """Distinct texts around anchors with their bytes before it, the number of each run's text, and how many runs have it."""
        body, numbers = self.data.tobytes(), {}
        of = np.array([numbers.setdefault((a - f, body[f : e + LENGTH]), len(numbers)) for a, f, e in zip(anchor.tolist(), first.tolist(), last.tolist())], np.int64)
        return list(numbers), of, np.bincount(of, minlength=len(numbers))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours, from running minima within segments of that width."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    up = np.minimum.accumulate(rows, 1).reshape(-1)
    down = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(down[: len(values) - width + 1], up[width - 1 : len(values)])


def repeated_strings(before: np.ndarray, texts: list[bytes], several: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, from the anchor, of each text's strings that another text or ``several`` copies hold.

    ``before`` counts each text's bytes before its anchor. A text without such a
    string gets a first start after its last.
    """
    sizes = np.array([len(t) for t in texts])
    left, right = int(before.max(initial=0)), int((sizes - before).max(initial=0))
    m = len(texts)
    first, last = np.full(m, 1, np.int64), np.full(m, 0, np.int64)
    with tempfile.TemporaryFile() as columns:
        table = np.zeros((m, left + right), np.uint8)
        for row, text, b in zip(table, texts, before):
            row[left - b : left - b + len(text)] = np.frombuffer(text, np.uint8)
        np.ascontiguousarray(table[:, ::-1].T).tofile(columns)
        del table
        columns.seek(0)
        order, common = np.arange(m), np.zeros(m, np.int32)
        for column in range(right - 1, -left - 1, -1):
            there = (column >= -before[order]) & (column < (sizes - before)[order])
            # 0 stands for no symbol, so that a byte of 0 is one.
            symbols = np.where(there, np.frombuffer(columns.read(m), np.uint8)[order].astype(np.int16) + 1, 0)
            moved = np.argsort(symbols, kind="stable")
            common = _next_common(symbols[moved], moved, common)
            order, there = order[moved], there[moved]
            # A text has no common prefix where it has no symbol.
            common[~there] = 0
            common[1:][~there[:-1]] = 0
            long = common >= length
            if column <= 0 and long.any():
                hit = order[long | np.append(long[1:], False)]
                last[hit] = np.where(first[hit] > last[hit], column, last[hit])
                first[hit] = column
    whole = several & (sizes >= length)
    return np.where(whole, -before, first), np.where(whole, sizes - before - length, last)


def _next_common(symbols: np.ndarray, moved: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Common prefixes of neighbours after a round: one more than the least between their old places, if their symbols agree."""
    out = np.zeros(len(moved), np.int32)
    same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
    a, b = moved[same - 1] + 1, moved[same]
    near = a == b
    out[same[near]] = common[b[near]] + 1
    same, a, b = same[~near], a[~near], b[~near]
    if len(same):
        level = np.frexp((b - a + 1).astype(np.float64))[1] - 1
        least = common
        for k in range(int(level.max()) + 1):
            rows = level == k
            out[same[rows]] = np.minimum(least[a[rows]], least[b[rows] - (1 << k) + 1]) + 1
            least = np.minimum(least[: -(1 << k)], least[1 << k :]) if len(least) > 1 << k else least
    return out


def _frequencies(_: list[int], payloads: list[bytes]) -> list[bytes]:
    """For each anchor 0 if no other place has it, 2 if very many blocks do, else 1."""
    parts = [[np.frombuffer(x, t) for x, t in zip(B.unpack(p), (np.uint64, np.uint8))] for p in payloads]
    keys, of = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    blocks = np.bincount(of, minlength=len(keys))
    places = np.bincount(of, np.concatenate([t for _, t in parts]) + 1, minlength=len(keys))
    answer = ((places > 1).astype(np.uint8) + (blocks > FREQUENT))[of]
    return [B.pack(x) for x in np.split(answer, np.cumsum([len(k) for k, _ in parts])[:-1])]


def _compared(_: list[int], payloads: list[bytes]) -> list[bytes]:
    """First and last repeated string of each text around an anchor."""
    parts = [B.unpack(p) for p in payloads]
    numbers: dict[tuple[int, bytes], int] = {}
    times: list[int] = []
    of = []
    for before, sizes, several, body in parts:
        own = []
        at = 0
        for b, size, more in zip(np.frombuffer(before, np.int32).tolist(), np.frombuffer(sizes, np.int32).tolist(), several):
            number = numbers.setdefault((b, body[at : at + size]), len(numbers))
            if number == len(times):
                times.append(0)
            times[number] += 1 + more
            own.append(number)
            at += size
        of.append(np.array(own, np.int64))
    first, last = repeated_strings(np.array([b for b, _ in numbers], np.int64), [t for _, t in numbers], np.array(times, np.int64) > 1)
    return [B.pack(first[o].astype(np.int32), last[o].astype(np.int32)) for o in of]


def drop_repeated_strings(docs: DataFrame, block_bytes: int = B.BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per input row: the UTF-8 bytes outside repeated strings.

    A byte goes when a string of 400 bytes that covers it also starts anywhere
    else in the corpus, the same text included. Strings never cross texts and
    are judged on the input. A null text is empty, and rows that share an id
    are separate texts. Other columns are ignored.
    """
    blocks, n = B.document_blocks(docs, block_bytes)

    def anchors(_: int, table: pa.Table) -> Iterator[tuple[int, bytes]]:
        strings = Strings(table)
        for bucket, rows in B.by_bucket(strings.keys % np.uint64(n)):
            yield bucket, B.pack(strings.keys[rows], strings.twice[rows].astype(np.uint8))

    def asked(strings: Strings, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, bytes]], Iterator[tuple[int, np.ndarray]]]:
        """Anchors of the runs to compare, the number of each one's text, how many runs have a text, the texts, and those that each bucket gets."""
        answer = np.zeros(len(strings.keys), np.uint8)
        for bucket, rows in B.by_bucket(strings.keys % np.uint64(n)):
            answer[rows] = np.frombuffer(B.unpack(answers[bucket])[0], np.uint8)
        anchor, first, last, homes = strings.compared(answer)
        texts, of, copies = strings.contexts(anchor, first, last)
        home = np.zeros(len(texts), np.uint64)
        home[of] = homes % np.uint64(n)
        return anchor, of, copies, texts, B.by_bucket(home)

    def questions(_: int, table: pa.Table, answers: dict[int, bytes]) -> Iterator[tuple[int, bytes]]:
        _anchor, _of, copies, texts, dealt = asked(Strings(table), answers)
        for bucket, own in dealt:
            before, bodies = np.array([texts[i][0] for i in own], np.int32), [texts[i][1] for i in own]
            yield bucket, B.pack(before, np.array([len(b) for b in bodies], np.int32), (copies[own] > 1).astype(np.uint8), b"".join(bodies))

    def cleaned(table: pa.Table, answers: dict[int, bytes]) -> pa.Table:
        strings = Strings(table)
        anchor, of, _copies, texts, dealt = asked(strings, {b - n: p for b, p in answers.items() if b >= n})
        first, last = np.ones(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for bucket, own in dealt:
            first[own], last[own] = (np.frombuffer(x, np.int32) for x in B.unpack(answers[bucket]))
        hit = first[of] <= last[of]
        anchor, of = anchor[hit], of[hit]
        edge = np.zeros(len(strings.data) + 1, np.int32)
        np.add.at(edge, anchor + first[of], 1)
        np.add.at(edge, anchor + last[of] + LENGTH, -1)
        gone = np.cumsum(edge, out=edge)[:-1] > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        inner = strings.offsets[:-1][strings.offsets[:-1] < len(gone)]
        starts[inner] = gone[inner]
        removed, spans = (np.append(np.cumsum(x, dtype=np.int32), 0)[strings.offsets - 1] for x in (gone, starts))  # the appended 0 stands before the first byte
        kept = [strings.data[a:b][~gone[a:b]].tobytes() for a, b in zip(strings.offsets[:-1], strings.offsets[1:])]
        return pa.table([pa.array(strings.ids, pa.int64()), *(pa.array(np.diff(x).astype(np.int64)) for x in (strings.offsets, removed, spans)), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    frequencies = B.answer(B.ask(blocks, anchors), _frequencies)
    compared = B.answer(B.ask(blocks, questions, frequencies), _compared)
    both = compared.unionByName(frequencies.withColumn("bucket", F.col("bucket") + n))
    empty = pa.table({**{c: pa.array([], pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")}, "kept": pa.array([], pa.binary())})
    return B.finish(blocks, both, cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", empty)


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes every document loses as repeated strings, and the digest of the rest."""
    cleaned = drop_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
