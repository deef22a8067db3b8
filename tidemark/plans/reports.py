"""Logging of summary reports for job runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)


def log_rows(title: str, report: DataFrame) -> list[Row]:
    """Collect, log and return the rows of a report. Use only for reports with a small, fixed row count."""
    rows = report.collect()
    log.info("%s:%s", title, "".join(f"\n  {row.asDict()}" for row in rows))
    return rows
