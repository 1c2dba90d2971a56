"""Personal data in documents: exact patterns, and boosted trees for looser forms.

Strict patterns find emails, IP addresses, card and phone numbers. Generators of
high recall then propose further, possibly overlapping spans: numbers written
without a country code or with other separators, spelled-out email signs, IPv6
addresses. Boosted trees judge each by its format and its context, a threshold
per kind accepts it, and of overlapping ones the likeliest stays. The trees are
trained on invented examples, so they need no labelled corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import text as T

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, rank of the kind, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match in a run of digits begins at its start, so the other places need no try.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What the generators propose for each kind.
GENERATORS = (
    re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]+)+"),
    re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){3,7}(?::?[0-9A-Fa-f]{1,4})(?![0-9A-Za-z:])"),
    re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[./_ -]{1,2}[0-9]{3,6}){2,4}(?![0-9A-Za-z])"),
    re.compile(r"(?<![0-9A-Za-z])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?![0-9A-Za-z])"),
)
_HINTS = (
    re.compile(r"mail|contact|write", re.I),
    re.compile(r"\bip\b|host|server|address", re.I),
    re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    re.compile(r"phone|call|tel|mobil|fax|reach", re.I),
    re.compile(r"order|invoice|version|isbn|item|page|total|date|between|from|since", re.I),
)


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int("0246813579"[int(d)]) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost and without overlap within a kind."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        # The part before the sign is one run, so a match can only begin at its start.
        start = at
        while start > end and _LOCAL.match(text, start - 1, start):
            start -= 1
        match = _EMAIL.match(text, start)
        if match:
            found.append((start, 0, end := match.end()))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in match.group().split("."))):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a proposed span."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    runs = [len(r) for r in re.findall(r"[0-9]+", span)] or [0]
    digits = "".join(c for c in span if "0" <= c <= "9")
    after = text[end : end + 2]
    return [
        kind, len(digits), len(runs), runs[0], runs[-1], max(runs), min(runs), span.count("-"), span.count(" "), span.count("."), span.count("/"), span.count("("),
        float(bool(digits) and luhn(digits)), float(span[:2] in ("19", "20")), float(span.count(":")), float(bool(re.search(r"\(at\)|\[at\]", span))), float(bool(re.search(r"\(dot\)|\[dot\]", span))),
        float(before.endswith(("$", "€", "£", "#", "v"))), float(after[:1] in ("%", "$", "€")), *(float(bool(h.search(before))) for h in _HINTS),
    ]


class Boosted:
    """Regression trees of depth two, fitted one after another to what the earlier ones leave of the log loss."""

    def __init__(self, rounds: int = 40, rate: float = 0.3):
        self.rounds, self.rate, self.trees = rounds, rate, []
        self.thresholds = [1.0] * len(KINDS)

    def _best(self, x: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
        best = (0.0, 0, np.inf)
        for column in range(x.shape[1]):
            for cut in np.unique(x[:, column])[:-1]:
                low = x[:, column] <= cut
                gain = sum(slope[s].sum() ** 2 / (weight[s].sum() + 1) for s in (low, ~low))
                best = max(best, (gain, column, float(cut)))
        return best[1:]

    def fit(self, x: np.ndarray, y: np.ndarray) -> Boosted:
        total = np.zeros(len(x))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            slope, weight = y - p, p * (1 - p)
            top = self._best(x, slope, weight)
            tree = [top]
            for side in (x[:, top[0]] <= top[1], x[:, top[0]] > top[1]):
                column, cut = self._best(x[side], slope[side], weight[side]) if side.any() else (0, np.inf)
                leaves = [side & (x[:, column] <= cut), side & (x[:, column] > cut)]
                tree.append((column, cut, *(self.rate * slope[s].sum() / (weight[s].sum() + 1) for s in leaves)))
            self.trees.append(tree)
            total += self._one(tree, x)
        return self

    @staticmethod
    def _one(tree: list, x: np.ndarray) -> np.ndarray:
        (column, cut), low, high = tree
        sides = [np.where(x[:, c] <= t, a, b) for c, t, a, b in (low, high)]
        return np.where(x[:, column] <= cut, *sides)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(self._one(t, x) for t in self.trees)))


def invented_examples(n: int = 3000, seed: int = 3) -> list[tuple[str, int, int, int, int]]:
    """Made-up personal and other spans in made-up contexts: text, start, kind, end, and 1 for personal."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    words = lambda: " ".join("".join(pick(*"abdeilmnorstu") for _ in range(rng.integers(2, 8))) for _ in range(4))
    out = []
    while len(out) < n:
        kind, personal = int(rng.integers(4)), int(rng.integers(2))
        hint = pick("", "", pick(("email", "contact"), ("server", "ip"), ("card", "visa"), ("phone", "call", "tel"))[0] if not personal else (("email", "write"), ("ip", "host"), ("card", "credit card"), ("phone", "tel", "call"))[kind][0])
        if kind == 0:
            name, host = words().split()[0] + digits(rng.integers(0, 3)), words().split()[0]
            span = f"{name} {pick('(at)', '[at]')} {host} {pick('(dot)', '[dot]', '.')} {pick('com', 'org', 'net')}" if personal else f"{name} @ {host}. {words().split()[0]}"
        elif kind == 1:
            span = ":".join(f"{v:x}" for v in rng.integers(4096, 65536, 8)) if personal else ":".join(f"{v:02d}" for v in rng.integers(0, 60, pick(4, 5)))
        elif kind == 2:
            body = digits(15)
            last = next(d for d in "0123456789" if luhn(body + d) == bool(personal))
            span = pick(".", "/", " - ", "_", "  ").join(re.findall("....", body + last))
        elif personal:
            area, mid, end = str(rng.integers(200, 999)), str(rng.integers(200, 999)), digits(4)
            span = pick(f"({area}) {mid}-{end}", f"{area}-{mid}-{end}", f"{area}.{mid}.{end}", f"{area} {mid} {end}")
        else:
            hint = pick("", "order", "from", "date", "version", "page", "total", "isbn")
            year = str(rng.integers(1900, 2040))
            span = pick(f"{year}-{digits(2)}-{digits(2)}", f"{digits(2)}/{digits(2)}/{year}", f"{year}-{rng.integers(1900, 2040)}", f"{digits(3)} {digits(3)}", f"{digits(2)}.{digits(2)}", f"{digits(4)}-{digits(5)}", " ".join(digits(2) for _ in range(rng.integers(3, 7))))
        before = f"{words()} {hint} "
        out.append((f"{before}{span} {words()}", len(before), kind, len(before) + len(span), personal))
    return out


def train(examples: list[tuple[str, int, int, int, int]] | None = None) -> Boosted:
    """Fit the trees on three quarters of the examples; the rest sets each kind's threshold for a precision of 99%."""
    examples = examples or invented_examples()
    x, y = np.array([features(*e[:4]) for e in examples]), np.array([e[4] for e in examples])
    kept = np.arange(len(x)) % 4 == 0
    model = Boosted().fit(x[~kept], y[~kept])
    scores = model.score(x[kept])
    for kind in range(len(KINDS)):
        own = x[kept][:, 0] == kind
        for limit in np.linspace(0.5, 0.99, 50):
            chosen = own & (scores >= limit)
            if chosen.any() and y[kept][chosen].mean() >= 0.99:
                model.thresholds[kind] = float(limit)
                break
    return model


def all_spans(text: str, base: list[Span], model: Boosted) -> list[Span]:
    """The strict spans and those that the trees accept, which overlap no other."""
    proposed = []
    for kind, generator in enumerate(GENERATORS):
        if kind == 0 and "@" not in text and "at)" not in text and "at]" not in text or kind == 1 and text.count(":") < 3:
            continue
        proposed += [(m.start(), kind, m.end()) for m in generator.finditer(text)]
    taken = bytearray(len(text) if proposed else 0)
    for start, _, end in base if proposed else ():
        taken[start:end] = b"\1" * (end - start)
    proposed = [s for s in proposed if taken.find(1, s[0], s[2]) < 0]
    if not proposed:
        return base
    scores = model.score(np.array([features(text, *s) for s in proposed]))
    found = list(base)
    for score, span in sorted(zip(-scores, proposed)):
        if -score >= model.thresholds[span[1]] and taken.find(1, span[0], span[2]) < 0:
            found.append(span)
            taken[span[0] : span[2]] = b"\1" * (span[2] - span[0])
    return sorted(found)


SCHEMA = "doc_id long, base array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>"


def personal_spans(docs: DataFrame, model: Boosted | None = None) -> DataFrame:
    """``doc_id, base, spans`` per input row: the strict spans and all spans, by start and kind, in code points.

    Null and empty texts have none. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model or train())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in T.pieces(whole):
                base = [strict_spans(text or "") for text in batch["text"].to_pylist()]
                every = [all_spans(text or "", own, sent.value) for text, own in zip(batch["text"].to_pylist(), base)]
                cells = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in rows], kind) for rows in (base, every)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *cells], names=["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, SCHEMA)


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text`` with each span of ``spans(doc_id, spans)`` replaced by its kind in brackets."""
    joined = docs.select("doc_id", "text").join(spans.select("doc_id", "spans"), "doc_id", "left")
    pieces = F.expr(
        "aggregate(coalesce(spans, array()), struct(0 as at, '' as out), (s, x) -> struct(greatest(s.at, x.end) as at, "
        "concat(s.out, substring(text, s.at + 1, greatest(x.start - s.at, 0)), '[', x.kind, ']') as out), s -> concat(s.out, substring(text, s.at + 1)))"
    )
    return joined.select("doc_id", pieces.alias("text"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _line(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the personal data of every document."""
    found = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_line("base").cast("binary"), 256).alias("base_sha256"), _line("spans").alias("spans"))
