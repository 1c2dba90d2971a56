"""Encoding, mixing, quality, personal data, toxicity and token counts on small rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from rcmspark.llm import bpe, mixing, pii, quality, token_counts, toxicity
from tests.llm import corpus as C
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def docs(spark):
    return C.frame(spark, C.texts())


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, none):
    ranks = bpe.read_ranks()
    coder = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert C.order((r.doc_id, list(r.ids), bytes(r.decoded)) for r in got) == C.order((i, coder.encode_ordinary(t or ""), (t or "").encode()) for i, t in C.texts())
    assert bpe.encode(none, ranks).count() == 0


def test_mix_meets_its_targets(spark, none):
    rng = random.Random(1)
    rows = [(k, C.prose(rng.randint(1, 60), k)) for k in range(800)] + [(900, None), (901, "")]
    docs = C.frame(spark, rows)
    mixed = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert C.order(map(tuple, mixed)) == C.order(map(tuple, again))
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in mixed:
        assert 0 <= r.copies <= 2 and len(r.shards) == r.copies and r.size == len(C.words(dict(rows)[r.doc_id]))
        taken[source[r.doc_id]] += r.copies * r.size
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    # Capital letters come before small ones, and null is last.
    left, weights, want = 1.5 * sum(size.values()), dict(zip(["B", "a", "b", None], [3, 1, 2, 3])), {}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 2 * size[s]]
        if not full:
            want |= share
            break
        for s in full:
            want[s] = 2 * size[s]
            left -= want[s]
            del weights[s]
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 30
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mixed)
    assert mixing.mix_sources(none).count() == 0


def test_mix_fills_the_room_that_long_documents_leave(spark):
    rng = random.Random(2)
    rows = [(k, "w " * (100000 if k % 2000 < 4 else rng.randint(5, 60))) for k in range(12000)]
    mixed = mixing.mix_sources(C.frame(spark, rows)).collect()
    taken, target, spare = Counter(), {}, defaultdict(list)
    for r in mixed:
        source = r.source_size, r.target
        assert len(r.shards) == r.copies <= 2 and all(0 <= s < 16 for s in r.shards)
        taken[source] += r.copies * r.size
        target[source] = r.target
        spare[source].append((r.copies, r.size))
    assert len(target) == 4
    for source, docs in spare.items():
        room = target[source] - taken[source]
        assert room >= 0
        # No document of fewer copies than others still fits.
        assert all(size > room for copies, size in docs if copies < max(docs)[0])


def test_quality_counts_and_verdicts(spark, none):
    line = C.prose(12, 3)
    rows = C.texts() + [(70, f"{line}\n{line}\n\n \n{line} #$%"), (71, " ".join(f"{w}***" for w in C.prose(200, 8).split()))]
    docs = C.frame(spark, rows)
    good = docs.where("doc_id between 20 and 60").select("doc_id")
    got = quality.quality_verdicts(docs, good).collect()
    want = []
    for i, text in rows:
        text, w = text or "", C.words(text)
        lines = [x for x in text.split("\n") if C.words(x)]
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        want.append((i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), len(w) < 10 or 100 * len(again) > 20 * len(w)))
    assert C.order((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == C.order(want)
    kept = {r.doc_id for r in got if r.kept}
    assert 71 not in kept and set(range(20, 32)) <= kept
    assert quality.quality_verdicts(none, none).count() == 0


def test_quality_learns_from_all_trusted_texts(spark):
    docs = spark.range(21000).selectExpr("id as doc_id", "concat('w', id, ' ', id % 7) as text")
    assert quality.likelihood_ratios(docs, docs.select("doc_id")) == pytest.approx([0.0] * quality.BUCKETS)


def test_personal_data(spark, none):
    # All of these are made up for the test.
    text = "mail ab.c@mail.example.com or é (555) 201-7788, card 4111 1111 1111 1111 at 10.0.0.256 10.0.0.25 +1 (555) 201-7788, order 2021-03-04"
    docs = C.frame(spark, [(1, text), (2, None), (3, C.prose(50, 1))])
    found = pii.personal_spans(docs)
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in found.collect()}
    assert got[2] == got[3] == []
    strict = {("email", "ab.c@mail.example.com"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 201-7788")}
    assert strict | {("phone", "(555) 201-7788")} == set(got[1])
    clean = {r.doc_id: r.text for r in pii.redact(docs, found).collect()}
    assert "ab.c" not in clean[1] and "[email]" in clean[1] and "order 2021-03-04" in clean[1] and clean[3] == C.prose(50, 1)
    assert pii.personal_spans(none).count() == 0


def test_strict_spans_equal_the_plain_patterns():
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice(["a", "@", ".", "-", "+", " ", "(", "4", "11", "1111", "255", "0256", "b.c"]) for _ in range(40))
        want = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                right = (True, all(int(x) <= 255 for x in m.group().split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and pii.luhn(digits), 9 <= len(digits) <= 15)
                want += [(m.start(), kind, m.end())] * right[kind]
        assert pii.strict_spans(text) == sorted(want)


def test_very_long_runs_take_seconds():
    model, began = pii.train(), time.process_time()
    for text in ("1" * 5000 + ".1.1.1", "x" * 10**6 + "@", "1" * 10**6, "x@" * 10**5, "a (at) " + "b" * 10**6, "555 201 7788, " * 10**4):
        pii.all_spans(text, pii.strict_spans(text), model)
    assert time.process_time() - began < 30


def test_boosted_trees_hold_on_unseen_examples():
    model, examples = pii.train(), pii.invented_examples(600, seed=8)
    scores = model.score(np.array([pii.features(*e[:4]) for e in examples]))
    accepted = [(e[4], s >= model.thresholds[e[2]]) for e, s in zip(examples, scores)]
    assert np.mean([bool(y) == bool(a) for y, a in accepted]) > 0.95


def test_toxicity_on_held_out_rows(spark, none):
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(900):
        words, toxic = C.prose(60, k).split(), k % 3 == 0
        if toxic:
            words[rng.randrange(60)] = "vile" + rng.choice(["", "st", "ness"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs, marks = C.frame(spark, rows + [(990, None), (991, "")]), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marks)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    held = {r.doc_id for r in marks.where(toxicity.held_out(marks["doc_id"])).collect()}
    right = [(scores[k] >= 0.3) == bool(t) for k, t in labels if k in held]
    assert 150 < len(right) < 300 and np.mean(right) > 0.9
    plain = toxicity.train(docs, marks.where("toxic = 0"))
    assert toxicity.toxicity_scores(docs, plain).where("toxic").count() == 0
    assert toxicity.drop_toxic(none, marks).count() == 0


def test_toxicity_learns_from_every_labelled_row(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "GROUP", 200_000)
    # Made-up texts: few of the many toxic ones hold the second word, so a part of the rows would not teach it.
    rows = [(k, f"{C.prose(12, k)} {('qualm' if k % 400 == 0 else 'vile') if k % 2 == 0 else 'kind'}") for k in range(16000)]
    docs = C.frame(spark, rows)
    model = toxicity.train(docs, spark.createDataFrame([(k, int(k % 2 == 0)) for k, _ in rows], "doc_id long, toxic int"))
    asked = C.frame(spark, [(k, f"{C.prose(12, 20000 + k)} {'qualm' if k % 2 == 0 else 'kind'}") for k in range(40)])
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(asked, model).collect()}
    assert np.mean([(s >= 0.5) == (k % 2 == 0) for k, s in scores.items()]) > 0.9


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_toxicity_encodes_texts_before_their_only_shuffle(spark, monkeypatch, broadcast):
    plans, store = [], toxicity.materialize
    monkeypatch.setattr(toxicity, "materialize", lambda rows: plans.append(plan_of(rows)) or store(rows))
    monkeypatch.setattr(toxicity, "GROUP", 8000)
    monkeypatch.setattr(toxicity, "LEAST_TRAINED", 1)
    docs = C.frame(spark, [(k, C.prose(20, k)) for k in range(200)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        toxicity.train(docs, spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    (plan,) = plans
    # One for the texts and one for the labels.
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == 2
    assert plan.index(" Exchange ") < plan.index("MapInArrow")


def test_token_counts_across_blocks(spark, tmp_path):
    want = defaultdict(list)
    for name, body in {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 9], "b": [1, 2, 3, 4, 5, 6, 7], "c": [9], "d": []}.items():
        np.array(body, "<u2").tofile(os.path.join(tmp_path, name))
        start = 0
        for at, token in enumerate(body):
            if token == 9:
                want[name].append((len(want[name]), start, at - start))
                start = at + 1
        if start < len(body):
            want[name].append((len(want[name]), start, len(body) - start))
    for size in (1, 2, 3, 100):
        got = token_counts.token_counts(spark, str(tmp_path), 9, "<u2", size).collect()
        assert sorted(r[:4] for r in got) == sorted((f, *d) for f, docs in want.items() for d in docs)


def test_token_files_of_one_name_stay_apart(spark, tmp_path):
    for folder, body in {"x": [1, 9, 2], "y": [1, 2, 3, 4]}.items():
        (tmp_path / folder).mkdir()
        np.array(body, "<u2").tofile(tmp_path / folder / "tokens")
    got = token_counts.token_counts(spark, f"{tmp_path}/*", 9).collect()
    assert sorted((r.path.split("/")[-2], *r[:4]) for r in got) == [("x", "tokens", 0, 0, 1), ("x", "tokens", 1, 2, 1), ("y", "tokens", 0, 0, 4)]


def test_token_counts_of_a_file_above_two_gigabytes(spark, tmp_path):
    length, ends = (1 << 30) + 100, [5, (1 << 30) + 7]
    with open(tmp_path / "long tokens", "wb") as file:
        for end in ends:
            file.seek(2 * end)
            file.write(np.array([9], "<u2").tobytes())
        file.truncate(2 * length)
    got = token_counts.token_counts(spark, str(tmp_path), 9).collect()
    assert sorted(r[1:4] for r in got) == [(0, 0, 5), (1, 6, ends[1] - 6), (2, ends[1] + 1, length - ends[1] - 1)]


def test_token_counts_in_a_store_that_only_spark_opens(spark, tmp_path, monkeypatch):
    np.array([1, 9, 2, 3, 9, 4], "<u2").tofile(tmp_path / "a")
    monkeypatch.setattr(token_counts, "_opens", lambda path: False)
    got = token_counts.token_counts(spark, str(tmp_path), 9, "<u2", 2).collect()
    assert sorted(r[:4] for r in got) == [("a", 0, 0, 1), ("a", 1, 2, 2), ("a", 2, 5, 1)]
