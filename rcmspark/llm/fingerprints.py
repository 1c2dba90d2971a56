"""Fingerprints of documents that add up over their paragraphs.

Each paragraph (a line) is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each place modulo 2**16. Texts with the same
paragraphs have equal fingerprints in whatever order these stand, and a fingerprint
follows an edit without the rest of the text: take the removed paragraphs' vectors
away and add the new ones.

The first places of a paragraph's vector come from a digest of its bytes and tell
documents apart. The others add 1 or -1 for each run of three of its words, so that
the distance of two fingerprints estimates how many such runs differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcmspark.llm import text as T

#: Places from a paragraph's digest, and places for its runs of words.
DIGEST, RUNS = 32, 256
_SLICE = 1 << 15


def vectors(texts: list[bytes]) -> np.ndarray:
    """A row for each text: the sum of its paragraphs' vectors. An empty text is one empty paragraph."""
    out = np.zeros((len(texts), DIGEST + RUNS), np.uint16)
    for k, body in enumerate(texts):
        digests = b"".join([blake2b(line, digest_size=2 * DIGEST).digest() for line in body.split(b"\n")])
        out[k, :DIGEST] = np.frombuffer(digests, "<u2").reshape(-1, DIGEST).sum(0, dtype=np.uint16)
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, offsets = T.word_spans(data, np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))
    runs = T.word_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    paragraph = np.searchsorted(np.flatnonzero(data == ord("\n")), starts) + owner
    first, words = runs, len(runs)
    for ahead in (1, 2):  # a paragraph's last words start shorter runs
        same = paragraph[ahead:] == paragraph[: words - ahead] if words > ahead else np.zeros(0, bool)
        following = np.zeros(words, np.uint64)
        following[: len(same)][same] = first[ahead:][same]
        runs = T.mix(runs * np.uint64(3) + following)
    for at in range(0, words, _SLICE):
        part, who = runs[at : at + _SLICE], owner[at : at + _SLICE]
        bits = np.stack([T.mix(part + np.uint64(k * 0x9E3779B97F4A7C15 & 2**64 - 1)) for k in range(1, RUNS // 64 + 1)], 1)
        edges = np.flatnonzero(np.diff(who, prepend=-1))
        ones = np.add.reduceat(np.unpackbits(bits.view(np.uint8), axis=1), edges, axis=0, dtype=np.uint16)
        counts = np.diff(edges, append=len(who)).astype(np.uint16)
        out[who[edges], DIGEST:] += 2 * ones - counts[:, None]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of word runs that each row of ``a`` has in common with that of ``b``, from 0 to 1; about 0.06 off.

    Without words on either side it is 1 for equal fingerprints and otherwise 0.
    """
    apart, own, other = (x[:, DIGEST:].view(np.int16).astype(float) for x in (np.ascontiguousarray(a - b), a, b))
    total = (own**2).sum(1) + (other**2).sum(1)
    near = 1 - (apart**2).sum(1) / np.where(total, total, 1)
    return np.where((a == b).all(1), 1.0, np.where(total, np.clip(near, 0, 1), 0.0))


def _shared(a: bytes, b: bytes) -> int:
    """Length of the leading whole paragraphs that two texts share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a.rfind(b"\n", 0, low) + 1


def fingerprints(rows: DataFrame, column: str = "text", versions: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` without their texts, with the fingerprint of each (as hexadecimal digits).

    The result has ``fingerprint`` for ``column`` and, for each text column V in
    ``versions``, ``V_fingerprint`` and ``V_likeness`` to ``column``. A version that
    starts with the same paragraphs takes their part over from the first text's
    fingerprint. A null text counts as empty. Equal rows stay. All other columns
    pass through, but for those with names of the result.
    """
    texts = [column, *versions]
    made = {"fingerprint": "string"} | {f"{v}_{k}": t for v in versions for k, t in (("fingerprint", "string"), ("likeness", "double"))}
    passed = [c for c in rows.columns if c not in texts and c not in made]

    def printed(part: pa.RecordBatch) -> pa.RecordBatch:
        bodies = {c: part[c].cast(pa.large_binary()).fill_null(b"").to_pylist() for c in texts}
        own = vectors(bodies[column])
        out = [_digits(own)]
        for version in versions:
            shared = [_shared(a, b) for a, b in zip(bodies[column], bodies[version])]
            vector = vectors([b[k:] for b, k in zip(bodies[version], shared)])
            kept = [i for i, k in enumerate(shared) if k]
            vector[kept] += own[kept] - vectors([bodies[column][i][shared[i] :] for i in kept])
            out += [_digits(vector), pa.array(likeness(own, vector))]
        return pa.RecordBatch.from_arrays([*(part[c] for c in passed), *out], names=[*passed, *made])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.pieces(batch, column):
                yield printed(part)

    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in passed), *(f"`{c}` {t}" for c, t in made.items())])
    return rows.select(*passed, *texts).mapInArrow(mapped, schema)


def _digits(vector: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in vector.astype("<u2")], pa.string())
