"""The index of persons and the de-identified copy of the billing data."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
import tempfile

from rcmspark.operators import persons
from rcmspark.plans import patients
from rcmspark.sources.readers import read_table
from rcmspark.sources.schemas import PATIENTS
from rcmspark.sources.sinks import table_location

BORN = dt.date(1980, 5, 17)
OTHER = dt.date(1981, 6, 18)


def index(spark, rows):
    return {r.patient_id: (r.person_id, r.records) for r in persons.patient_master_index(spark.createDataFrame(rows, PATIENTS)).collect()}


def test_rows_of_one_person(spark):
    rows = [  # invented people
        (9, "Doe, Ann", BORN, None, None), (10, " ann DOE", BORN, "M1", None),  # same words and date
        (11, "Ann Doe", None, None, "m1 "), (12, "Doe Ann", persons.UNKNOWN_BIRTH, "M2", "M1"), (13, "Ann,Doe", None, "M2", None),  # a chain of numbers
        (14, "Ann Ann Doe", BORN, "M1", None), (15, "Änn Doe", BORN, "M1", None),  # other names
        (20, "Bo Li", BORN, "M3", None), (21, "Bo Li", OTHER, "M3", None),  # two dates share a number
        (30, "Cy Ray", BORN, "M4", None), (31, "Cy Ray", OTHER, "M4", None), (32, "Cy Ray", None, "M4", None), (33, "Ray Cy", BORN, None, None),  # linked by a row without a date
        (40, None, BORN, "M5", None), (41, None, BORN, "M5", None), (42, " , ", BORN, "M5", None), (43, "Di", None, " ", ""), (44, "Di", None, "", " "),
    ]
    alone = {str(i): (str(i), 1) for i in (14, 15, 20, 21, 31, 32, 40, 41, 42, 43, 44)}
    assert index(spark, rows) == {**alone, **{str(i): ("9", 5) for i in range(9, 14)}, "30": ("30", 2), "33": ("30", 2)}
    assert index(spark, rows[:0]) == {}


def test_persons_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [
        (i, rng.choice(["Kim Lee", "LEE, KIM", "Lee Kim Kim", "Jo"]), rng.choice([None, None, None, *(BORN + dt.timedelta(d) for d in range(25))]),
         *(rng.choice([None, *(f"N{k}" for k in range(70))]) for _ in range(2)))
        for i in range(1, 161)
    ]

    def match(a, b):
        if sorted(re.split(r"[,\s]+", a[1].upper())) != sorted(re.split(r"[,\s]+", b[1].upper())):
            return False
        return a[2] == b[2] if a[2] and b[2] else bool({*a[3:]} & {*b[3:]} - {None})

    want = {}
    left = list(rows)
    while left:
        group = [left.pop(0)]
        for row in group:
            near = [b for b in left if match(row, b)]
            group += near
            left = [b for b in left if b not in near]
        mixed = len({r[2] for r in group if r[2]}) > 1
        for r in group:
            same = [b[0] for b in group if not mixed or b is r or (r[2] and b[2] == r[2])]
            want[str(r[0])] = (str(min(same)), len(same))
    assert len({v for v in want.values()}) < 150 and index(spark, rows) == want


def test_shared_tables_keep_links_and_spans_but_no_names(spark, small_dir):
    root = tempfile.mkdtemp(prefix="shared-")
    claims = patients.deidentify_billing(spark, small_dir, secret="invented for this test", root=root)
    tables = {n: spark.read.parquet(table_location(spark, n, root, f"{small_dir}#shared")) for n in ("shared_denials", "shared_payments", "shared_patients")}
    for table in (claims, *tables.values()):
        assert not {"patient_name", "date_of_birth", "check_number", "primary_insurance_id"} & {*table.columns}
        assert not [c for c, kind in table.dtypes if kind.startswith("timestamp")]
    assert tables["shared_patients"].columns == ["patient_id", "birth_year"]

    def token(kind, key):
        return hashlib.sha256(f"invented for this test|{kind}|{key}".encode()).hexdigest()

    def days(patient):
        return dt.timedelta(1 + int(token("shift", patient or "")[:8], 16) % 365)

    owner = {r.claim_id: r.patient_id for r in patients.inputs.claims(spark, small_dir).collect()}
    payments = patients.inputs.payments(spark, small_dir).collect()
    got = {r.payment_id: r for r in tables["shared_payments"].collect()}
    assert len(got) == len(payments)
    for r in payments:
        new = got[token("payment", r.payment_id)]
        assert new.claim_id == (r.claim_id and token("claim", r.claim_id)) and new.payer_id == r.payer_id
        assert new.posted_date == (r.posted_date and r.posted_date - days(owner.get(r.claim_id)))
    raw = read_table(spark, small_dir, "raw_denials").where("denial_id is not null").count()
    assert tables["shared_denials"].count() == raw and tables["shared_denials"].join(claims, "claim_id", "left_semi").count() > 0
