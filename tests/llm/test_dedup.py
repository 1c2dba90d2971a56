"""Exact, near, window and string deduplication against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rcmspark.llm import exact_dedup, near_dedup, suffix_dedup, window_dedup
from tests.llm import corpus as C


@pytest.fixture(scope="module")
def docs(spark):
    return C.frame(spark, C.texts())


def _exact(rows):
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for body, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, C.sha(body)) for i in ids]
    return C.order(out)


def test_exact_groups(docs):
    assert C.order(tuple(r) for r in exact_dedup.exact_groups(docs).collect()) == _exact(C.texts())


def test_exact_groups_compare_texts_when_digests_agree(docs):
    from pyspark.sql import functions as F

    got = exact_dedup.exact_groups(docs, digest=lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1))
    assert C.order(tuple(r)[:4] for r in got.collect()) == C.order(r[:4] for r in _exact(C.texts()))


def test_dropping_exact_copies_keeps_columns_and_one_row(docs):
    got = exact_dedup.drop_exact_copies(docs)
    assert got.columns == docs.columns
    ids = Counter(r.doc_id for r in got.collect())
    assert ids[8] == 0 and ids[7] == 1 and ids[5] == 1 and ids[6] == 0 and ids[None] == 1


def _near(rows):
    sets: dict = {}
    for i, text in rows:
        w = [re.sub("[A-Z]", lambda m: m.group().lower(), x) for x in C.words(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return sets, root


def test_near_duplicates(docs):
    sets, root = _near(C.texts())
    for r in near_dedup.near_duplicate_groups(docs).collect():
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_near_pairs_within_a_family(spark):
    """Texts from one template are just not similar enough for a link, but each has one near copy."""
    rng, template, rows = random.Random(3), C.prose(524, 500).split(), []

    def changed(name, places):
        return " ".join(f"{name}x{i}" if i % 5 == 4 and i // 5 in places else w for i, w in enumerate(template))

    for k in range(169):
        # Any two of these sets of eight places share one place at most.
        places = {13 * j + (k // 13 + k % 13 * j) % 13 for j in range(8)}
        more = rng.sample(sorted(set(range(104)) - places), 13)
        text = changed(k, places)
        words = text.split()
        for i in more:
            words[5 * i + 4] = f"copy{k}x{i}"
        rows += [(2 * k, text), (2 * k + 1, " ".join(words))]
    got = near_dedup.near_duplicate_groups(C.frame(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_repeated_windows(spark):
    rows = [r for r in dict.fromkeys(C.texts()) if r != (None, None)]
    seen, want = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        w = C.words(text)
        gone = [False] * len(w)
        for a in range(len(w) - 19):
            window = tuple(w[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        want.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = window_dedup.drop_repeated_windows(C.frame(spark, rows))
    assert C.order(tuple(r) for r in got.collect()) == C.order(want)


def _with_null_characters() -> list[tuple[int, str]]:
    """Copied passages full of NUL characters, at different places of short texts."""
    passage = "\0".join(C.prose(90, 5).split()) + "\0" * 30
    return [(k, "\0" * (k % 3) + C.prose(k % 7, k) + passage[k % 5 * 40 :] + "\0" * (k % 4)) for k in range(30)]


@pytest.mark.parametrize("texts", [C.texts(), _with_null_characters()], ids=["odd", "null characters"])
@pytest.mark.parametrize("frequent", [64, 0])
def test_repeated_strings(spark, monkeypatch, frequent, texts):
    """With 0 every repeated string is compared in pieces, as around very frequent anchors."""
    monkeypatch.setattr(suffix_dedup, "_SLICE", 5000)
    rows = [(i, (t or "").encode()) for i, t in texts]
    count = Counter(t[a : a + 400] for _, t in rows for a in range(len(t) - 399))
    want = []
    for i, t in rows:
        gone = bytearray(len(t))
        for a in range(len(t) - 399):
            if count[t[a : a + 400]] > 1:
                gone[a : a + 400] = b"\x01" * 400
        want.append((i, len(t), sum(gone), len(re.findall(b"\x01+", bytes(gone))), C.sha(bytes(x for x, g in zip(t, gone) if not g))))
    if not frequent:
        plain = suffix_dedup._frequencies
        monkeypatch.setattr(suffix_dedup, "_frequencies", lambda b, p: _all_frequent(plain(b, p)))
    got = suffix_dedup.drop_repeated_strings(C.frame(spark, texts), sum(len(t) for _, t in rows) // 6)
    assert C.order((r[0], r[1], r[2], r[3], C.sha(bytes(r[4]))) for r in got.collect()) == C.order(want)


def _all_frequent(payloads):
    import numpy as np

    from rcmspark.llm import blocks

    return [blocks.pack(np.where(np.frombuffer(blocks.unpack(p)[0], np.uint8) > 0, 2, 0).astype(np.uint8)) for p in payloads]


def test_empty_tables(spark):
    none = C.frame(spark, [(1, "a")]).where("false")
    for operator in (exact_dedup.exact_groups, exact_dedup.drop_exact_copies, near_dedup.drop_near_copies, window_dedup.drop_repeated_windows, suffix_dedup.drop_repeated_strings):
        assert operator(none).count() == 0
