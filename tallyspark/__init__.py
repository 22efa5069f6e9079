"""tallyspark: product and business analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   - reading the raw tables (Parquet, CSV) with their stored order.
* ``functions`` - Column expressions: coercion, binning, rounding, p-values.
* ``operators`` - reusable DataFrame -> DataFrame building blocks: profiling,
  cleaning, exact distributed quantiles, global ranking and tiers, outlier
  fences, set overlap, association, experiment statistics.
* ``plans``     - the analyses of each product area, written over the operators.
* ``streaming`` - incremental versions of the ingest and monitoring jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
