"""Structured Streaming jobs that keep lake tables up to date.

Ingestion jobs append to the RAW tables and downstream jobs read those as streams, so jobs can be chained on one lake.

Backfills and corrections arrive days or months late and must not be dropped, so watermarks cannot bound the state.
Small per-key state is kept in Spark's state store. State that grows with the data is kept in tables, where each
micro-batch either appends or overwrites only the affected daily or hourly partitions.
"""
