"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions, so
the expressions compile into whole-stage code and never leave the JVM.
"""

from rcmspark.functions.aging import age_days, aging_bucket, aging_labels
from rcmspark.functions.dates import month_start, week_start
from rcmspark.functions.keys import surrogate_key
from rcmspark.functions.numeric import half_up_ratio, money, pct
from rcmspark.functions.text import clean_diagnosis_code, normalize_code, trim_spaces

__all__ = [
    "age_days",
    "aging_bucket",
    "aging_labels",
    "clean_diagnosis_code",
    "half_up_ratio",
    "money",
    "month_start",
    "normalize_code",
    "pct",
    "surrogate_key",
    "trim_spaces",
    "week_start",
]
