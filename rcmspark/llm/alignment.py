"""Alignment of the tokens that two tokenizers give the same text.

Tokens of A (byte-level BPE) and B (sentence pieces) are cut into groups wherever
both end at the same byte; the last two tokens of a group are linked. How often each
pair of ids is linked in the whole corpus tells which ids of the two vocabularies
stand for each other.

Most groups are one token of A and the token of B with the same bytes, which a table
computed beforehand names. Those links are counted in one number per id of A. Only
other links are counted by pair, with a shuffle. The most frequent pairs' counts, up
to a fixed number, go to all tasks; documents look up the rest with a join.

Texts are cut before words, where neither tokenizer ever joins anything, and a
worker encodes and aligns each word it meets once.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, compress
from operator import sub

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import blocks as B
from rcmspark.llm import text as T
from rcmspark.sources.sinks import materialize

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs whose counts are sent to all tasks (16 bytes each).
FREQUENT_PAIRS = 1 << 18
#: A worker forgets its words beyond this number of characters.
_REMEMBERED = 1 << 22
#: A space after a visible character starts a word, which runs up to the next such space; white space at the end joins the last word.
_WORD = regex.compile(r" \s*+\S*+(?:[^\S ]\s*+\S*+)*+(?:\s++\Z)?+")


@dataclass
class Aligner:
    """Both tokenizers, read from their files' contents, and the words aligned so far."""

    a_file: bytes
    b_file: bytes
    known: dict[str, tuple] = field(default_factory=dict)
    size: int = 0

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = tokenizers.Tokenizer.from_buffer(self.a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.b_file)
        characters = {c: b for b, c in _byte_characters().items()}
        size = max(self.a.get_vocab().values()) + 1
        self.a_bytes = [b""] * size
        for token, k in self.a.get_vocab().items():
            self.a_bytes[k] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        if any(" " in p.replace("▁", " ").lstrip(" ") for p in pieces):
            raise ValueError("a piece of B holds a space after another character, so that texts can't be cut before words")
        of_bytes = {b: k for k, b in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(k) and not self.b.is_unknown(k)}
        self.same = np.array([of_bytes.get(b, -1) for b in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.written = np.array([[f"{k}{after}" for k in range(max(size, len(pieces)))] for after in ",|;\n"], object)

    def words(self, texts: list[str]) -> list[list[tuple | None]]:
        """What is known of each word of each text, a space in front; an empty text has no words."""
        if self.size > _REMEMBERED:
            self.known, self.size = {}, 0
        found = [_WORD.findall(" " + t) if t else [] for t in texts]
        new = {w for words in found for w in words}.difference(self.known)
        self.size += sum(map(len, new))
        self._learn(list(new))
        return [[self.known[w] for w in words] for words in found]

    def _learn(self, words: list[str]) -> None:
        """Align words all at once and remember of each: its groups as text, its numbers of tokens of A and of B and
        of groups, its links to the same bytes, and its other links; nothing of a word that B changes."""
        words.sort(key=lambda w: w[-1].isspace())  # only words with a visible end may stand before others
        parts = self.b.encode([w[1:] for w in words], num_threads=1)  # B puts the space in front itself
        kept = [b"".join(map(self.b_bytes.__getitem__, ids)) == w.encode() for w, ids in zip(words, parts)]
        self.known.update((w, None) for w, same in zip(words, kept) if not same)
        words, parts = list(compress(words, kept)), list(compress(parts, kept))
        if not words:
            return
        apart = bisect_left(words, True, key=lambda w: w[-1].isspace())
        ids = [x.ids for x in self.a.encode_batch_fast(["".join(words[:apart]), *words[apart:]], add_special_tokens=False)]
        a, b = np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(chain.from_iterable(parts), np.int64)
        a_ends, b_ends, ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), np.cumsum([len(w.encode()) for w in words])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, shared), np.searchsorted(b_ends, shared)
        # Each token's place in the text of all groups, and what follows it there.
        a_place = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_last[:-1] + 1]), np.diff(a_last, prepend=-1))
        b_place = np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
        after = np.zeros(len(a) + len(b), np.int64)
        after[a_place[a_last]] = 1
        after[b_place[b_last]] = np.where(np.isin(shared, ends), 3, 2)
        written = np.empty(len(after), np.int64)
        written[a_place], written[b_place] = a, b
        groups = "".join(self.written[after, written].tolist()).split("\n")
        x, y = a[a_last], b[b_last]
        same = self.same[x] == y
        same_links, other_links = x[same].astype(np.uint32).tobytes(), (x << 32 | y)[~same].astype(np.uint64).tobytes()
        counts = [np.searchsorted(e, ends, "right") for e in (a_ends, b_ends, shared, shared[same], shared[~same])]
        until = np.stack(counts, 1).tolist()
        before = [0] * 5
        for word, text, now in zip(words, groups, until):
            n_a, n_b, n, _, _ = map(sub, now, before)
            self.known[word] = text, n_a, n_b, n, same_links[4 * before[3] : 4 * now[3]], other_links[8 * before[4] : 8 * now[4]]
            before = now


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in A's entries: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


_aligners: dict[tuple[bytes, bytes], Aligner] = {}


def aligner(a_file: bytes, b_file: bytes) -> Aligner:
    """One aligner per worker, which later tasks use again."""
    if (a_file, b_file) not in _aligners:
        _aligners.clear()
        _aligners[a_file, b_file] = Aligner(a_file, b_file)
    return _aligners[a_file, b_file]


_GROUPED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
_MATCHED = "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"


def _grouped(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """Per document the numbers of its tokens and groups, and its links, packed."""
    sent = docs.sparkSession.sparkContext.broadcast((a_file, b_file))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*sent.value)
        for batch in batches:
            for part in T.pieces(batch):
                out = []
                for words in both.words(part["text"].fill_null("").to_pylist()):
                    if None in words or not words:
                        out.append((0, 0, 0, "", B.pack(b"", b"")))
                        continue
                    groups, a, b, n, same, other = zip(*words)
                    out.append((sum(a), sum(b), sum(n), sha256(";".join(groups).encode()).hexdigest(), B.pack(b"".join(same), b"".join(other))))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, zip(*out))], names=[x.split()[0] for x in _GROUPED.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, _GROUPED)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same-byte links and the other links of a batch, each with the places where documents end."""
    same, other = zip(*map(B.unpack, batch["links"].to_pylist()))
    ends = lambda parts, width: np.cumsum([len(x) // width for x in parts])
    return np.frombuffer(b"".join(same), np.uint32), ends(same, 4), np.frombuffer(b"".join(other), np.uint64), ends(other, 8)


def pair_counts(grouped: DataFrame, size: int) -> tuple[np.ndarray, DataFrame]:
    """How often each id of A is linked to the id of the same bytes, and ``pair, times`` of all other links."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, pairs, times = np.zeros(size, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        row = lambda x, y: pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)), pa.array(y)], names=["pair", "times"])
        for batch in batches:
            if not batch.num_rows:
                continue
            own, _, other, _ = _links(batch)
            totals += np.bincount(own, minlength=size)
            found, places = np.unique(np.concatenate([pairs, other]), return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, places, np.concatenate([times, np.ones(len(other), np.int64)]))
            pairs, times = found, sums
            if len(pairs) > 1 << 20:
                yield row(pairs, times)
                pairs, times = pairs[:0], times[:0]
        yield row(pairs, times)
        used = np.flatnonzero(totals)
        yield row(-1 - used, totals[used])  # below zero: links to the same bytes

    counts = materialize(grouped.select("links").mapInArrow(counted, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")))
    totals = np.zeros(size, np.int64)
    for pair, times in counts.where("pair < 0").collect():  # at most one for each id of A
        totals[-1 - pair] = times
    return totals, counts.where("pair >= 0")


def align(docs: DataFrame, a_file: bytes, b_file: bytes, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_best`` counts the links whose pair is the most frequent of its id of B, and
    ``count_sum`` adds up how often the pairs of all links occur in the corpus. Null
    and empty texts have no tokens, and neither have texts that a tokenizer changes
    (those with U+2581, for instance): all numbers are 0 and the digest is ''.
    Repeated and null ids keep their rows. Other columns are ignored.
    """
    both = aligner(a_file, b_file)
    same = both.same
    stored = materialize(_grouped(docs, a_file, b_file).withColumn("row", F.monotonically_increasing_id()))
    totals, counts = pair_counts(stored, len(same))
    best = np.zeros(len(both.b_bytes), np.int64)
    for b, times in counts.groupBy(F.col("pair").bitwiseAND(2**32 - 1).alias("b")).agg(F.max("times")).collect():  # at most one for each id of B
        best[b] = times
    np.maximum.at(best, same[same >= 0], totals[same >= 0])
    top = counts.orderBy(F.desc("times"), "pair").limit(frequent_pairs).toPandas().sort_values("pair")
    sent = docs.sparkSession.sparkContext.broadcast((same, totals, best, top["pair"].to_numpy(np.uint64), top["times"].to_numpy(np.int64)))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, totals, best, pairs, times = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            own, own_ends, other, other_ends = _links(batch)
            at = np.minimum(np.searchsorted(pairs, other), max(len(pairs) - 1, 0))
            found = pairs[at] == other if len(pairs) else np.zeros(len(other), bool)
            often = np.zeros(len(other), np.int64)
            often[found] = times[at[found]]
            sums = _between(totals[own], own_ends) + _between(often, other_ends)
            firsts = _between(totals[own] == best[same[own]], own_ends) + _between(found & (often == best[other & np.uint64(2**32 - 1)]), other_ends)
            rare = []
            for start, end in zip([0, *other_ends[:-1]], other_ends):
                left, n = np.unique(other[start:end][~found[start:end]], return_counts=True)
                rare.append([{"pair": int(p), "times": int(k)} for p, k in zip(left, n)])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(firsts), pa.array(sums), pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))], names=["row", "n_best", "count_sum", "rare"])

    rows = stored.select("row", "links").mapInArrow(matched, _MATCHED)
    asked = rows.select("row", F.inline("rare").alias("pair", "asked"))
    highest = docs.sparkSession.createDataFrame([(int(b), int(best[b])) for b in np.flatnonzero(best)], "b long, highest long")
    rated = counts.join(F.broadcast(highest), F.col("pair").bitwiseAND(2**32 - 1) == F.col("b")).select("pair", "times", (F.col("times") == F.col("highest")).cast("long").alias("is_best"))
    answered = asked.join(rated, "pair").select("row", (F.col("asked") * F.col("is_best")).alias("n_best"), (F.col("asked") * F.col("times")).alias("count_sum"))
    facts = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("doc_id", "long"), ("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups_sha256", "string"))]
    zero = F.lit(0).cast("long")
    parts = stored.select("row", *facts, zero.alias("n_best"), zero.alias("count_sum")).unionByName(rows.select("row", *nothing, "n_best", "count_sum")).unionByName(answered.select("row", *nothing, "n_best", "count_sum"))
    summed = parts.groupBy("row").agg(*[F.max(c).alias(c) for c in facts], F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return summed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def _between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the runs of values that end at ``ends``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[ends], prepend=0)


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two vocabulary files of a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, A_FILE), "rb") as a, open(os.path.join(folder, B_FILE), "rb") as b:
        return a.read(), b.read()


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of all documents."""
    return align(spark.read.parquet(f"{data_dir}/documents.parquet"), *read_tokenizers())
