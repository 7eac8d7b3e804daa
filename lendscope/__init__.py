"""Loan-portfolio credit-risk analytics on Apache Spark.

The package turns a raw small-business loan extract into a cleansed loan
table, ranks industries and states by observed default rate, fits and
applies an interpretable probability-of-default model, builds an
expected-loss scorecard with a Grow / Maintain / Tighten policy per
industry-state segment, and underwrites whole tables (or streams) of loan
applications with reason codes.

Layout:

* ``functions``  - column expressions (cleansers, rounding, rates, scoring)
* ``sources``    - scans, tables, flat-file and JSON sinks, model documents
* ``operators``  - DataFrame -> DataFrame steps (rankings, scorecard, model,
  underwriting, reports, status refresh)
* ``plans``      - runnable jobs taking ``(spark, data_dir)``
* ``streaming``  - Structured Streaming variants of ingest, status refresh
  and underwriting
"""

from lendscope.policy import Policy

__all__ = ["Policy"]
