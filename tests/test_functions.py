"""Column expressions: ratios, buckets, codes, keys and periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rcmspark.functions import aging_bucket, aging_labels, clean_diagnosis_code, half_up_ratio, pct, surrogate_key
from rcmspark.functions.dates import month_ends, week_start
from rcmspark.functions.text import normalize_code, trim_spaces


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "n, d, want",
    [(23, 160, "14.38"), (1, 0, None), (-23, 160, "-14.38"), (23, -160, "-14.38"), (0, 5, "0.00"), (2, 3, "66.67")],
)
def test_pct_half_up(spark, n, d, want):
    got = one(spark, pct(F.lit(n), F.lit(d)))
    assert got == (None if want is None else Decimal(want))


def test_ratio_is_exact_where_doubles_fail(spark):
    # 10,000 balances of 1.01 and 10,001 of 1.00: the true mean is 1.004999..., so it rounds to 1.00.
    total = Decimal("1.01") * 10_000 + Decimal("1.00") * 10_001
    got = one(spark, half_up_ratio(F.lit(total), F.lit(20_001)))
    assert got == Decimal("1.00")


def test_ratio_six_places(spark):
    assert one(spark, half_up_ratio(F.lit(10), F.lit(3), scale=6)) == Decimal("3.333333")
    assert one(spark, half_up_ratio(F.lit(20), F.lit(3), scale=6)) == Decimal("6.666667")


def test_custom_bucket_labels(spark):
    assert aging_labels((15, 45, 75)) == ["0-15", "16-45", "46-75", "75+"]
    df = spark.createDataFrame([(15,), (16,), (75,), (76,), (-1,), (None,), (0,)], "age int")
    label, order = aging_bucket("age", (15, 45, 75))
    got = [(r["b"], r["o"]) for r in df.select(label.alias("b"), order.alias("o")).collect()]
    assert got == [("0-15", 1), ("16-45", 2), ("46-75", 3), ("75+", 4), ("75+", 4), ("75+", 4), ("0-15", 1)]


def test_default_buckets_edges(spark):
    df = spark.createDataFrame([(30,), (31,), (60,), (61,), (90,), (91,)], "age int")
    label, _ = aging_bucket("age", (30, 60, 90))
    assert [r[0] for r in df.select(label).collect()] == ["0-30", "31-60", "31-60", "61-90", "61-90", "90+"]


@pytest.mark.parametrize(
    "raw, want",
    [(" e11.9 ", "E11.9"), ("i10", "I10"), ("a 1 2", "A 1 2"), ("123", "123"),
     ("x-", None), ("A.1", None), ("", None), (None, None)],
)
def test_clean_diagnosis_code(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "c string")
    got = df.select(clean_diagnosis_code("c").alias("v")).first()["v"]
    assert got == want
    if got is not None:
        again = spark.createDataFrame([(got,)], "c string").select(clean_diagnosis_code("c")).first()[0]
        assert again == got


def test_trim_keeps_tabs_and_empty(spark):
    df = spark.createDataFrame([(" paid ",), ("PAID\t",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_code("s")).collect()]
    assert got == ["PAID", "PAID\t", "", None]
    assert df.select(trim_spaces(F.lit(" a b "))).first()[0] == "a b"


def test_surrogate_key_null_positions_differ(spark):
    a = one(spark, surrogate_key(F.lit("a"), F.lit(None).cast("string")))
    b = one(spark, surrogate_key(F.lit(None).cast("string"), F.lit("a")))
    assert a != b and len(a) == 32


def test_week_starts_monday(spark):
    assert one(spark, week_start(F.lit(dt.date(2024, 1, 7)))) == dt.date(2024, 1, 1)


def test_month_ends():
    ends = month_ends(dt.date(2024, 1, 1), dt.date(2024, 12, 1))
    assert ends[0] == dt.date(2024, 1, 31) and ends[1] == dt.date(2024, 2, 29) and len(ends) == 12


def test_ratio_paths_agree(spark):
    # Made-up amounts: signs, zero, and large denominators where decimal division rounds its last digit.
    rows = [(Decimal(n), Decimal(d)) for n, d in [
        ("23.00", "160.00"), ("-5.00", "3.00"), ("1.00", "0.00"), ("0.00", "7.00"),
        ("123456.78", "98765432.10"), ("333333.33", "-99999999.99"), ("12.34", "1234567.89"),
    ]]
    df = spark.createDataFrame(rows, "n decimal(24,2), d decimal(24,2)")
    for factor, scale in ((100, 2), (1, 2), (1, 6)):
        by_name = half_up_ratio("n", "d", factor=factor, scale=scale)
        by_col = half_up_ratio(F.col("n"), F.col("d"), factor=factor, scale=scale)
        got = df.select(by_name.alias("a"), by_col.alias("b"), "n", "d").collect()
        for r in got:
            assert r["a"] == r["b"]
            if r["d"] != 0:
                exact = (Decimal(factor) * r["n"] / r["d"]).quantize(Decimal(1).scaleb(-scale), rounding="ROUND_HALF_UP")
                assert r["a"] == exact, (r, exact)
