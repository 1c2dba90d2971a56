"""Fingerprints: order of paragraphs, edits, likeness and odd rows."""

from __future__ import annotations

import numpy as np

from rcmspark.llm.fingerprints import fingerprints, likeness, vectors
from tests.llm import corpus as C

PARAGRAPHS = [C.prose(30 + k, k).encode() for k in range(20)]


def test_paragraphs_add_up_in_any_order():
    whole = vectors([b"\n".join(PARAGRAPHS), b"\n".join(reversed(PARAGRAPHS)), b"\n".join(PARAGRAPHS[:-1]), b"\n".join(PARAGRAPHS[1:])])
    single = vectors(PARAGRAPHS)
    assert (whole[0] == single.sum(0, dtype=np.uint16)).all() and (whole[0] == whole[1]).all()
    assert (whole[0] - single[-1] == whole[2]).all() and (whole[2] - single[0] + single[-1] == whole[3]).all()
    assert len({row.tobytes() for row in vectors([b"", b"\n", b"\n\n", b" ", b"a b", b"a  b", b"a\nb", b"a\n\nb", b"ab"])}) == 9


def test_likeness_follows_the_shared_share():
    text = [C.prose(400, 7 + k).encode() for k in range(40)]
    halves = [a[: len(a) // 2] + b[len(b) // 2 :] for a, b in zip(text, text[1:])]
    own = vectors(text)
    assert (likeness(own, own) == 1).all()
    assert abs(likeness(own[1:], vectors(halves)).mean() - 0.5) < 0.05
    assert likeness(own[1:], own[:-1]).max() < 0.3


def test_versions_of_odd_rows(spark):
    texts = [t for _, t in C.texts()]
    rows = [(k, t, (t or "")[: len(t or "") // 2] + "\nnew end", texts[k - 1]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, edited string, next string, fingerprint int, vector string")
    got = {r.doc_id: r for r in fingerprints(docs, "text", ("edited", "next")).collect()}
    assert len(got) == len(rows)
    own, edited, following = (vectors([(r[c] or "").encode() for r in rows]) for c in (1, 2, 3))
    near = likeness(own, edited), likeness(own, following)
    for k in range(len(rows)):
        assert (got[k].fingerprint, got[k].edited_fingerprint, got[k].next_fingerprint) == tuple(x[k].astype("<u2").tobytes().hex() for x in (own, edited, following))
        assert (got[k].edited_likeness, got[k].next_likeness, got[k].vector) == (near[0][k], near[1][k], "x")
    assert fingerprints(docs.where("false")).count() == 0
