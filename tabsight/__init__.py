"""tabsight: prediction work on tables, written as Spark jobs.

The package cleans and profiles raw tables, builds features and labels from
cross-sections, panels and daily series, fits and cross-validates linear,
logistic and tree models, and reports intervals, robust errors, ROC curves,
cost-based thresholds and forecasts, all as Spark DataFrames.

Layout:

- ``sources``: table readers and writers (Parquet, CSV), declared schemas and
  the shared work folder for written tables and checkpoints.
- ``functions``: Column-level helpers (parsing, safe arithmetic, calendar
  parts, seeded hashing) and small numeric routines for test statistics.
- ``operators``: reusable DataFrame-to-DataFrame steps: ranking and exact
  quantiles, profiling, feature engineering, sampling, linear models on
  distributed Gram sums, exact regression trees and scoring metrics.
- ``plans``: the case-study jobs, one function of ``(spark, base_dir)`` per
  result table.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
