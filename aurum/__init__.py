"""Customer analytics for a gold-trading app on Apache Spark.

The package turns raw order and user exports into typed tables and computes
cohort retention, funnels, revenue trends, value tiers, recency/frequency
segments, data-quality audits and streaming rollups as DataFrame plans.
"""

__version__ = "0.1.0"
