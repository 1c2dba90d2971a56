"""Table-level cleaning: typed casts, text normalisation, key checks, generic staging.

These are the steps every stager is made of. ``stage_table`` composes them for
any extract given its schema, key and code and label columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcmspark.functions.text import normalize_code, trim_spaces


def conform(df: DataFrame, schema: Mapping[str, str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Cast each column of ``schema`` (name -> Spark type) in that order; others drop.

    Casts are plain ANSI casts: a malformed date or amount, or an overflow,
    fails the job instead of turning NULL. ``rename`` maps source to output
    names for columns whose name changes.
    """
    rename = rename or {}
    inverse = {v: k for k, v in rename.items()}
    return df.select(*[F.col(inverse.get(c, c)).cast(t).alias(c) for c, t in schema.items()])


def normalize_text(df: DataFrame, codes: Iterable[str] = (), labels: Iterable[str] = ()) -> DataFrame:
    """Trim and upper-case code columns; only trim label columns; keep the rest as is."""
    codes, labels = set(codes), set(labels)
    out = []
    for c in df.columns:
        if c in codes:
            out.append(normalize_code(c).alias(c))
        elif c in labels:
            out.append(trim_spaces(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL; an empty-string key is kept."""
    return df.where(F.col(key).isNotNull())


def stage_table(
    raw: DataFrame,
    schema: Mapping[str, str],
    key: str | None = None,
    codes: Iterable[str] = (),
    labels: Iterable[str] = (),
    *,
    one_per_key: bool = False,
) -> DataFrame:
    """Generic staging: drop NULL keys, cast to ``schema``, normalise codes and labels.

    With ``one_per_key`` rows sharing a key are copies and one of them is
    kept; ``dropDuplicates`` on the key aggregates partially before its
    shuffle.
    """
    rows = drop_null_keys(raw, key) if key else raw
    staged = normalize_text(conform(rows, schema), codes, labels)
    return staged.dropDuplicates([key]) if (key and one_per_key) else staged
