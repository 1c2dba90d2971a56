"""Small corpora with odd rows, and plain versions of what the operators compute."""

from __future__ import annotations

import hashlib
import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, id long, block string, keys string, body string, size string, component string"

_rng = random.Random(4)
_VOCABULARY = ["".join(_rng.choice("abcdefgéñß") for _ in range(_rng.randint(2, 7))) for _ in range(400)]


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(_VOCABULARY) for _ in range(words))


def edited(text: str, changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(_VOCABULARY)
    return " ".join(words)


def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: nulls, empty and blank texts, equal rows, copies, near copies, shared passages and one long text."""
    base, passage = prose(300, 1), prose(90, 2)
    out: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One  two\nthree"), (6, "One two three"), (7, base), (8, base), (8, base),
        (None, prose(40, 3)), (None, None), (9, edited(base, 5, 4)), (10, edited(base, 12, 5)), (11, edited(base, 60, 6)), (12, "x" * 3000), (13, "ab " * 700),
        (14, "\x00 \x1f   \U0001f600"), (15, prose(20000, 7)),
    ]
    out += [(20 + k, f"{prose(50 + k, 30 + k)} {passage} {prose(40, 60 + k)}") for k in range(12)]
    out += [(40 + k, edited(prose(200, 99), 4, k)) for k in range(20)]
    return out


def frame(spark, rows: list[tuple[int | None, str | None]]):
    """The rows with language, source and columns whose names the operators use themselves."""
    full = [(i, t, ("en", "de", None)[k % 3], ("a", "b", "B", None)[k % 4], k, "x", None, "y", "z", "w") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def order(rows) -> list:
    return sorted(rows, key=repr)
