"""Revenue-cycle analytics on Spark.

The package turns raw billing and clinical extracts (claims, denials, payments,
patients, referrals, therapy episodes) into staged tables, accounts-receivable
and denial marts, cash and clinical-operations reports, and data checks. Every
job is a lazy DataFrame plan built from built-in Spark expressions, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``functions`` -- column expressions (text normalisation, aging buckets,
  exact half-up ratios, surrogate keys, date periods).
* ``sources``   -- declared schemas, readers, and writers for views and tables.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (staging,
  aging, marts, checks, clinical intervals, scoring).
* ``plans``     -- whole jobs over a folder of raw tables, one per report.
* ``streaming`` -- Structured Streaming ingestion that keeps tables current.
"""

from rcmspark.config import Defaults

__all__ = ["Defaults"]
