"""Spark jobs for an online shop's data: analytical queries, loads with
integrity checks, layout jobs that let scans skip data, synthetic data
generation, streaming ingestion and a few marketing analytics.

Every job is a DataFrame-to-DataFrame function. Job runners that take
``(spark, folder)`` read the shop extracts from ``folder`` and call them.
"""

__all__ = ["session"]
