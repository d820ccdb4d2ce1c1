"""Customer-retention analytics for food-delivery order data, built on Spark DataFrames.

The package turns three tables (customers, restaurants, orders) and their raw CSV landing feeds
into cohort retention grids, churn classes, delivery-time reports, restaurant rankings and
recency-frequency-monetary (RFM) segments.  Every operator is a function from DataFrames to a
lazy DataFrame, so Catalyst sees the whole plan; numbers are exact decimals and ties are broken
deterministically, so a laptop and a cluster give the same rows.

Layout:

* ``tiffin.sources``   - table readers, CSV line parsing and validation, feed loaders, table writes
* ``tiffin.functions`` - shared column expressions (exact ratios, month offsets, labels) and the
  distributed exact quantile tiles
* ``tiffin.operators`` - the analyses: cohorts, churn, delivery, restaurants, RFM, data quality,
  merges, identity resolution, models and approximate variants
* ``tiffin.plans``     - runnable jobs that read a table folder and chain operators into reports
* ``tiffin.streaming`` - Structured Streaming ingestion and continuously maintained summaries
"""

__version__ = "0.1.0"
