"""Data quality: RAW quality gates, model tests, source data audits, and check results."""
