"""Vectorised word and hash helpers over Arrow text columns.

Words are maximal runs of bytes other than space and tab to carriage return.
Hashes are polynomial over a random value per symbol, modulo 2**64, taken from
cumulative sums, so that every window of a text is hashed in a few numpy
passes without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SLICE = 1 << 20
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_symbols = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, _SLICE + 64)
        inverse = np.uint64(pow(int(_BASES[base]), -1, 1 << 64))
        up, down = np.full(size, _BASES[base]), np.full(size, inverse)
        up[0] = down[0] = 1
        have = _powers[base] = (np.cumprod(up), np.cumprod(down))
    return have


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the offsets between them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def pieces(table: pa.Table | pa.RecordBatch, column: str = "text", most: int = 2 << 20) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text, so that work arrays stay small."""
    if not table.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < table.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield table.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the offsets of the texts counted in words."""
    solid = ~_IS_SPACE[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    start[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, origin + _SLICE, "right")))
        body = data[origin : ends[last - 1]]
        up, down = powers(len(body) + 1)
        total = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(_symbols[_LOWER[body] if lower else body] * up[: len(body)], out=total[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (total[b] - total[a]) * down[a]
        first = last
    return mix(out)


def window_hashes(values: np.ndarray, n: int, base: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` values; windows may cross texts, which the caller masks out."""
    count = max(0, len(values) - n + 1)
    out = np.empty(count, np.uint64)
    for a in range(0, count, _SLICE):
        part = values[a : min(a + _SLICE, count) + n - 1]
        up, down = powers(len(part) + 1, base)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        k = len(part) - n + 1
        out[a : a + k] = (total[n:] - total[:k]) * down[:k]
    return mix(out)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random 64-bit value that stands for each byte in :func:`window_hashes`."""
    return _symbols[data]


def window_owner(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts at ``offsets`` (in symbols): which windows of ``n`` lie in one text, and each one's text."""
    total = int(offsets[-1])
    count = max(0, total - n + 1)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[:count]
    inside = np.arange(n, n + count) <= offsets[1:][owner] if count else np.zeros(0, bool)
    return inside, owner


def covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Mask of ``total`` symbols that windows of ``n`` at ``starts`` cover."""
    starts = np.asarray(starts, np.int64)
    edge = np.bincount(starts, minlength=total + 1) - np.bincount(starts + n, minlength=total + 1)
    return np.cumsum(edge)[:total] > 0
