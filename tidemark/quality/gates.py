"""Data quality gates that a run must pass, evaluated as of a given time.

Each gate returns a single-row report with ``check_name``, ``observed`` and ``passed``. A gate whose observed value is
null passes, unless the caller enables ``strict`` mode.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import times
from tidemark.operators import deliveries
from tidemark.operators.dedup import find_duplicate_keys

# Columns that must be non-null for a RAW row to be usable.
CRITICAL_COLUMNS = {
    "raw_prices": ("asset_id", "date", "close"),
    "raw_sentiment": ("date", "value"),
}

# Lookback windows and thresholds for the gates.
LOAD_NULL_WINDOW = timedelta(hours=2)
DAILY_NULL_WINDOW = timedelta(hours=24)
MAX_AGE = timedelta(hours=48)
VOLUME_WINDOW = timedelta(days=8)
EXPECTED_VOLUME_RATIO = (0.5, 1.5)
COVERAGE_DAYS = 7
MAX_MISSING_DAYS = 3

HOUR = timedelta(hours=1)


def has_critical_null(table_name: str) -> Column:
    """Return a predicate matching rows of the RAW table that have a null in any critical column."""
    return reduce(or_, [F.isnull(name) for name in CRITICAL_COLUMNS[table_name]])


def _build_gate(
    name: str, df: DataFrame, metric: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    observed = F.col("observed")
    return df.agg(metric.cast("double").alias("observed")).select(
        F.lit(name).alias("check_name"),
        observed,
        F.coalesce(predicate(observed), F.lit(True)).alias("passed"),
    )


def count_critical_nulls(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Count rows with a null in a critical column. The gate passes if there are none."""
    return _build_gate(
        "raw_nulls",
        raw_df.filter(has_critical_null(table_name)),
        F.count("*"),
        lambda count: count == 0,
    )


def null_gate(
    raw_df: DataFrame, table_name: str, now: datetime, lookback: timedelta
) -> DataFrame:
    """Check rows ingested within the lookback window for nulls in critical columns."""
    return count_critical_nulls(deliveries.since(raw_df, now - lookback), table_name)


def duplicate_gate(staged_prices: DataFrame) -> DataFrame:
    """Check that staged prices have no duplicate asset-day keys."""
    duplicates = find_duplicate_keys(staged_prices, schemas.ASSET_DAY_KEY)
    return _build_gate(
        "staged_duplicates", duplicates, F.count("*"), lambda count: count == 0
    )


def freshness_gate(raw_df: DataFrame, now: datetime) -> DataFrame:
    """Check the hours since the last load against ``MAX_AGE``."""
    age_hours = (
        times.seconds_between(F.max("_ingested_at"), times.timestamp_literal(now))
        / HOUR.total_seconds()
    )
    return _build_gate(
        "freshness", raw_df, age_hours, lambda hours: hours <= MAX_AGE / HOUR
    )


def coverage_gate(
    raw_sentiment: DataFrame, today: date, max_missing_days: int = MAX_MISSING_DAYS
) -> DataFrame:
    """Check that at most ``max_missing_days`` of the last ``COVERAGE_DAYS`` days have no sentiment rows."""
    recent_df = raw_sentiment.filter(
        F.col("date").between(today - timedelta(days=COVERAGE_DAYS - 1), today)
    )
    missing_days = COVERAGE_DAYS - F.size(F.collect_set("date"))
    return _build_gate(
        "sentiment_coverage",
        recent_df,
        missing_days,
        lambda days: days <= max_missing_days,
    )


def volume_gate(raw_df: DataFrame, now: datetime) -> DataFrame:
    """Check the ratio of today's row count to the recent daily mean, which includes today."""
    daily_counts = (
        deliveries.since(raw_df, now - VOLUME_WINDOW)
        .groupBy(deliveries.ingest_date())
        .count()
    )
    today_count = F.max(
        F.when(F.col("ingest_date") == times.as_utc(now).date(), F.col("count"))
    )
    return _build_gate(
        "volume_anomaly",
        daily_counts,
        today_count / F.avg("count"),
        lambda ratio: ratio.between(*EXPECTED_VOLUME_RATIO),
    )


def daily_gates(
    raw_prices: DataFrame,
    raw_sentiment: DataFrame,
    staged_prices: DataFrame,
    now: datetime,
    *,
    strict: bool = False,
) -> list[DataFrame]:
    """Return the five gate reports for the daily quality run."""
    reports = [
        null_gate(raw_prices, "raw_prices", now, DAILY_NULL_WINDOW),
        duplicate_gate(staged_prices),
        freshness_gate(raw_prices, now),
        coverage_gate(raw_sentiment, times.as_utc(now).date()),
        volume_gate(raw_prices, now),
    ]
    if strict:
        return [
            report.withColumn("passed", F.col("passed") & F.isnotnull("observed"))
            for report in reports
        ]
    return reports
