"""Prefilter rows by asset and date range so that only possible key matches are shuffled.

Assets are hashed into a fixed number of buckets, and each bucket's minimum and maximum key date is broadcast. This
bounds the broadcast size regardless of the number of keys. Hash collisions only add false positives, so the filter must
be followed by an exact join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import union_all
from tidemark.schemas import ASSET_DAY_KEY

SLOTS = 1 << 20


def filter_within_key_range(
    df: DataFrame, keys_df: DataFrame, before: float = 0, after: float = 0
) -> DataFrame:
    """Keep rows in their asset's key date range, widened by ``before`` and ``after`` days. May keep false positives."""
    return _join_key_ranges(df, keys_df, before, after, "left_semi")


def filter_outside_key_range(
    df: DataFrame, keys_df: DataFrame, before: float = 0, after: float = 0
) -> DataFrame:
    """Return the exact complement of ``filter_within_key_range``, including rows with a null date."""
    return _join_key_ranges(df, keys_df, before, after, "left_anti")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose asset and date are not in ``keys_df``."""
    unmatched_df = filter_within_key_range(df, keys_df).join(
        keys_df, list(ASSET_DAY_KEY), "left_anti"
    )
    return filter_outside_key_range(df, keys_df).unionByName(unmatched_df)


def left_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left join ``df`` to ``keys_df`` on asset and date."""
    return union_all(
        [
            filter_within_key_range(df, keys_df).join(
                keys_df, list(ASSET_DAY_KEY), "left"
            ),
            filter_outside_key_range(df, keys_df),
        ]
    )


def _join_key_ranges(
    df: DataFrame, keys_df: DataFrame, before: float, after: float, how: str
) -> DataFrame:
    bucket = F.pmod(F.xxhash64("asset_id"), F.lit(SLOTS))
    epoch_day = F.unix_date("date").cast("bigint")
    ranges_df = keys_df.groupBy(bucket.alias("_slot")).agg(
        F.min(epoch_day).alias("_first"), F.max(epoch_day).alias("_last")
    )
    in_range = (bucket == F.col("_slot")) & epoch_day.between(
        F.col("_first") - before, F.col("_last") + after
    )
    return df.join(F.broadcast(ranges_df), in_range, how)
