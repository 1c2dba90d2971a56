"""Interval jobs against brute force over day sets, on made-up and sample episodes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from rcmspark.operators import clinical
from rcmspark.operators.staging import stage_therapies
from rcmspark.sources.readers import read_table

AS_OF = dt.date(2025, 1, 1)
SCHEMA = (
    "therapy_id bigint, patient_id bigint, referral_id bigint, therapy_type string, start_date date, "
    "end_date date, discharge_reason string"
)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


# Made-up episodes: overlaps, touching ends, an open episode, an inverted one, NULL type and NULL start.
EPISODES = [
    (1, 10, None, "iv", "2024-01-01", "2024-01-10", None),
    (2, 10, None, " IV ", "2024-01-05", "2024-01-20", None),
    (3, 10, None, "tpn", "2024-01-21", "2024-01-25", None),
    (4, 10, None, "tpn", "2024-03-01", "2024-02-01", None),
    (5, 11, None, None, "2024-12-20", None, None),
    (6, 11, None, "iv", "2024-12-30", "2025-02-01", None),
    (7, 12, None, "iv", None, "2024-05-01", None),
    (8, 12, None, "enteral", "2023-12-25", "2024-01-02", None),
    (9, 13, None, "iv", "2024-06-01", "2024-06-01", None),
    (10, 13, None, "iv", "2024-06-01", "2024-06-03", None),
]


def days_of(start, end):
    out, cur = set(), start
    while cur <= end:
        out.add(cur)
        cur += dt.timedelta(days=1)
    return out


def brute(rows):
    """Covered days per episode, from plain Python."""
    eps = []
    for tid, pid, _, ttype, start, end, _ in rows:
        if start is None or pid is None:
            continue
        t = ttype.strip(" ").upper() if ttype is not None else None
        cover_end = end or AS_OF
        eps.append((str(tid), str(pid), t, start, days_of(start, cover_end) if cover_end >= start else set()))
    return eps


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(a, b, c, e, d(f), d(g), h) for a, b, c, e, f, g, h in EPISODES]
    return rows, clinical.episodes(stage_therapies(spark.createDataFrame(rows, SCHEMA)), AS_OF)


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    raw = read_table(spark, small_dir, "therapies")
    rows = [tuple(r) for r in raw.collect()]
    return rows, clinical.episodes(stage_therapies(raw), AS_OF)


@pytest.fixture(params=["made_up", "sample"])
def case(request):
    return request.getfixturevalue(request.param)


def test_therapy_days(case):
    rows, eps = case
    want = defaultdict(lambda: [0, set(), None])
    for _, pid, t, start, days in brute(rows):
        g = want[(pid, t)]
        g[0] += 1
        g[1] |= days
        g[2] = start if g[2] is None else min(g[2], start)
    expected = {k: (v[0], len(v[1]), v[2], max(v[1]) if v[1] else None) for k, v in want.items()}
    got = {(r["patient_id"], r["therapy_type"]): (r["episodes"], r["therapy_days"], r["first_start"], r["last_day"])
           for r in clinical.therapy_days(eps).collect()}
    assert got == expected


def test_merged_spells(case):
    rows, eps = case
    per_patient = defaultdict(list)
    for _, pid, _, _, days in brute(rows):
        if days:
            per_patient[pid].append(days)
    expected = set()
    for pid, spans in per_patient.items():
        spans.sort(key=min)
        cur, n = set(spans[0]), 1
        for s in spans[1:]:
            if min(s) <= max(cur) + dt.timedelta(days=1):
                cur |= s
                n += 1
            else:
                expected.add((pid, min(cur), max(cur), len(cur), n))
                cur, n = set(s), 1
        expected.add((pid, min(cur), max(cur), len(cur), n))
    got = {tuple(r) for r in clinical.merged_therapy_spells(eps).collect()}
    assert got == expected


def test_census(case):
    rows, eps = case
    first, last = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    by_day = defaultdict(set)
    by_type = defaultdict(set)
    for _, pid, t, _, days in brute(rows):
        for day in days:
            if first <= day <= last:
                by_day[day].add(pid)
                by_type[(day, t)].add(pid)
    got = {r["census_date"]: r["census"] for r in clinical.patient_census_daily(eps, first, last).collect()}
    assert len(got) == 366
    assert all(got[day] == len(by_day.get(day, ())) for day in got)
    got_t = {(r["census_date"], r["therapy_type"]): r["census"]
             for r in clinical.census_by_therapy_type(eps, first, last).collect()}
    assert got_t == {k: len(v) for k, v in by_type.items()}


def test_overlapping_pairs(case):
    rows, eps = case
    eps_b = brute(rows)
    expected = set()
    for i, (ta, pa, ya, _, da) in enumerate(eps_b):
        for tb, pb, yb, _, db in eps_b[i + 1:]:
            shared = da & db
            if pa == pb and shared:
                first, second = sorted([ta, tb])
                same = ya is not None and yb is not None and ya == yb
                expected.add((pa, first, second, len(shared), same))
    got = [tuple(r) for r in clinical.overlapping_episodes(eps, bin_days=7).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_active_month_end(case):
    rows, eps = case
    first, last = dt.date(2022, 1, 31), dt.date(2024, 12, 31)
    from rcmspark.functions.dates import month_ends
    ends = month_ends(first, last)
    active = {e: {pid for _, pid, _, _, days in brute(rows) if e in days} for e in ends}
    expected = {}
    for i, e in enumerate(ends):
        prev = active[ends[i - 1]] if i else set()
        expected[e] = (len(active[e]), len(active[e] - prev))
    got = {r["month_end"]: (r["active"], r["new_patients"])
           for r in clinical.active_patients_month_end(eps, first, last).collect()}
    assert got == expected
