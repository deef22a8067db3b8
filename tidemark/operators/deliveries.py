"""Lineage filters for RAW rows. RAW is append-only, so any earlier state of the lake can be rebuilt from it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import UNDATED_PERIOD, timestamp_literal, format_period

UNSTAMPED_LOAD = UNDATED_PERIOD


def ingest_date() -> Column:
    """Return the date on which a row was ingested."""
    return F.col("_ingested_at").cast("date").alias("ingest_date")


def load_name(timestamp_column: str) -> Column:
    """Return the monthly load name ('yyyy-MM') for a timestamp, or ``UNSTAMPED_LOAD`` if it is null."""
    return format_period(F.col(timestamp_column), "month")


def filter_by_load(raw: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``load_name`` is ``name``."""
    if name == UNSTAMPED_LOAD:
        return raw.filter(F.isnull("_ingested_at"))
    ingested_at = F.col("_ingested_at")
    month_start = F.lit(f"{name}-01").cast("timestamp_ntz")
    return raw.filter(
        (ingested_at >= month_start)
        & (ingested_at < month_start + F.expr("INTERVAL 1 MONTH"))
    )


def filter_as_of(raw: DataFrame, time: datetime) -> DataFrame:
    """Return the rows ingested at or before ``time``, excluding those with a null timestamp."""
    return raw.filter(F.col("_ingested_at") <= timestamp_literal(time))


def since(raw: DataFrame, time: datetime) -> DataFrame:
    """Return the rows ingested at or after ``time``."""
    return raw.filter(F.col("_ingested_at") >= timestamp_literal(time))


def before(raw: DataFrame, time: datetime) -> DataFrame:
    """Return the rows ingested before ``time`` or with a null timestamp (the complement of ``since``)."""
    ingested_at = F.col("_ingested_at")
    return raw.filter(ingested_at.isNull() | (ingested_at < timestamp_literal(time)))


def exclude_batches(raw: DataFrame, batch_ids: Collection[str]) -> DataFrame:
    """Filter out the given batches, keeping rows with a null batch id."""
    batch_id = F.col("_batch_id")
    return (
        raw.filter(batch_id.isNull() | ~batch_id.isin(list(batch_ids)))
        if batch_ids
        else raw
    )
