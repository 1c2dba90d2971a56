"""Text normalisation of codes, labels and diagnosis codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rcmspark.functions.util import col


def trim_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces only.

    Spark's ``trim`` strips the space character and nothing else, so tabs,
    no-break spaces and inner spaces survive and an empty string stays empty.
    """
    return F.trim(col(c))


def normalize_code(c) -> Column:
    """Code form used throughout: trimmed of spaces, then upper-cased."""
    return F.upper(F.trim(col(c)))


def clean_diagnosis_code(c) -> Column:
    """Upper-cased, trimmed diagnosis code, or NULL when it is too short.

    A code needs at least three characters among A-Z and 0-9. Dots, inner
    spaces and other characters are kept as they are, not validated, so the
    result is unchanged by cleaning it again.
    """
    u = F.upper(F.trim(col(c)))
    alnum = F.length(F.regexp_replace(u, "[^A-Z0-9]", ""))
    return F.when(alnum >= 3, u)
