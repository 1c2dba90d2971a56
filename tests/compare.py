"""Row-set comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return v


def normalise(rows, columns=None):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, drop: tuple[str, ...] = ()):
    cols = [c for c in spark_df.columns if c not in drop]
    got = normalise(tuple(r) for r in spark_df.select(*cols).collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names[: len(spark_df.columns)] == spark_df.columns, (names, spark_df.columns)
    idx = [names.index(c) for c in cols]
    want = normalise(tuple(r[i] for i in idx) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
