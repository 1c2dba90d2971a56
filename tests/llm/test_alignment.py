"""Token alignment against whole texts encoded and cut one by one."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from rcmspark.llm import alignment
from tests.llm import corpus as C

EXTRA = [(100, "a  b \n c\n\n  d  "), (101, "▁ is taken for a space"), (102, " \x1c!\x1c x　y\xa0 z"), (103, "<s> <|endoftext|> </s>"), (104, "x" * 3000 + " " * 3000), (105, "it's  é ﬁ")]


def plain(both: alignment.Aligner, text: str) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Groups of ids of A and of B for a whole text."""
    if not text:
        return []
    body = f" {text}".encode()
    a, b = both.a.encode(f" {text}", add_special_tokens=False).ids, both.b.encode(text)
    if b"".join(both.a_bytes[x] for x in a) != body or b"".join(both.b_bytes[y] for y in b) != body:
        return []
    a_ends, b_ends = list(accumulate(len(both.a_bytes[x]) for x in a)), list(accumulate(len(both.b_bytes[y]) for y in b))
    out, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        out.append((tuple(a[i:k]), tuple(b[j:m])))
        i, j = k, m
    return out


@pytest.mark.parametrize("frequent_pairs", [alignment.FREQUENT_PAIRS, 40, 0])
def test_links_and_counts_equal_those_of_whole_texts(spark, frequent_pairs):
    files = alignment.read_tokenizers()
    both, rows = alignment.Aligner(*files), C.texts() + EXTRA
    groups = [(i, plain(both, t or "")) for i, t in rows]
    counts = Counter((a[-1], b[-1]) for _, found in groups for a, b in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for i, found in groups:
        links = [(a[-1], b[-1]) for a, b in found]
        digest = C.sha(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)) if found else ""
        want.append((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest))
    got = alignment.align(C.frame(spark, rows).repartition(4), *files, frequent_pairs=frequent_pairs).collect()
    assert C.order(map(tuple, got)) == C.order(want)


def test_no_documents(spark):
    assert alignment.align(C.frame(spark, C.texts()).where("false"), *alignment.read_tokenizers()).count() == 0
