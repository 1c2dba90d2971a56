"""Surrogate keys for mart rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rcmspark.functions.util import col

# Text that stands for a NULL part of a surrogate key.
NULL_TOKEN = "_null_"


def surrogate_key(*cols) -> Column:
    """Lowercase hex MD5 of the parts as text joined by '-', NULL written '_null_'.

    ``concat_ws`` would silently skip NULLs and make (a, NULL) and (NULL, a)
    collide, hence the explicit token.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
