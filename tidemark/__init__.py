"""tidemark: incremental event ingestion and data quality on Spark.

A paged event feed is routed (accepted, quarantined or duplicate), good rows
land idempotently in a bronze table, a typed silver view and a daily gold
series are derived from it, and table tests, dataset contracts, quarantine
reports and run alerts are computed from the same tables.  Every operator is
a DataFrame function; jobs in :mod:`tidemark.jobs` wire them to a folder of
Parquet tables.
"""

__all__ = ["jobs"]
