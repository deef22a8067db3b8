"""Deduplication by key and duplicate key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the greatest tuple of ``precedence`` columns, plus any extra ``aggregates``.

    Nulls rank lowest and strings compare by code point. Partial aggregation reduces each task's rows before the
    shuffle, so even a heavily duplicated key shuffles only one row per task.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence)).alias("best"), *aggregates
    )
    return grouped.select(
        ["best.*" if name == "best" else name for name in grouped.columns]
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
