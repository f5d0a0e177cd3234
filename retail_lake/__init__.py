"""Retail sales data lake on Spark.

Extracts source tables into dated raw snapshots, merges repeated extracts by key,
cleans stores, articles, sales and sale lines into trusted Parquet tables through
declarative table specs, and builds store reports, dashboard KPIs and data-quality
checks on top of them.  Every step is a Spark DataFrame transformation.
"""

__all__ = ["specs"]
