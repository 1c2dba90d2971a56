"""Cash collections against hand-worked rows, and where tables may be stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from rcmspark.operators.cash import cash_collections
from rcmspark.sources.sinks import _warehouse

# Made-up claims: payer, posting date, paid, allowed, patient responsibility.
CLAIMS = [
    ("A", dt.date(2024, 3, 1), D("90.00"), D("120.00"), D("20.00")),
    ("A", dt.date(2024, 3, 1), D("103.00"), D("100.00"), None),
    ("A", dt.date(2024, 3, 9), None, D("50.00"), D("50.00")),
    ("B", dt.date(2024, 3, 1), D("20000.01"), D("0.01"), None),
    ("B", None, D("7.00"), D("7.00"), None),
]
SCHEMA = "payer_id string, posted_date date, paid_amount decimal(12,2), allowed_amount decimal(12,2), patient_responsibility decimal(12,2)"


def test_cash_by_payer(spark):
    got = cash_collections(spark.createDataFrame(CLAIMS, SCHEMA), by=["payer_id"])
    rows = {(r["payer_id"], r["posting_date"].day): tuple(r)[2:] for r in got.collect()}
    assert rows == {
        ("A", 1): (2, D("193.00"), D("200.00"), D("-7.00"), D("-3.50"), False),
        ("A", 9): (1, None, D("0.00"), None, None, False),
        ("B", 1): (1, D("20000.01"), D("0.01"), D("20000.00"), D("200000000.00"), True),
    }


def test_cash_by_month(spark):
    (row,) = cash_collections(spark.createDataFrame(CLAIMS[:3], SCHEMA), "month").collect()
    assert tuple(row) == (dt.date(2024, 3, 1), 3, D("193.00"), D("200.00"), D("-7.00"), D("-3.50"), False)


def test_local_warehouse_is_refused_on_a_cluster():
    assert _warehouse("local[4]", "file:/tmp/warehouse") == "file:/tmp/warehouse"
    assert _warehouse("yarn", "hdfs://store/warehouse") == "hdfs://store/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        _warehouse("yarn", "file:/tmp/warehouse")
