"""Salted aggregations and joins for skewed data, where one key may account for most of the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 4096

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_col: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add ``aggregates`` grouped by ``keys`` to every row, treating null as a regular key value.

    A plain window, or a join with the aggregate, would send a whole group to one task. Instead, groups are salted with
    the hash of ``salt_col``, which should vary within each group. Partial aggregates are computed per salt bucket,
    merged per group, and joined back on the salted key.
    """
    salted_df = df.withColumn(
        "_slice",
        F.struct(
            *keys, F.pmod(F.xxhash64(salt_col), F.lit(SALT_BUCKETS)).alias("salt")
        ),
    )
    partial_df = salted_df.groupBy("_slice").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()]
    )
    group_window = Window.partitionBy([F.col("_slice")[key] for key in keys])
    totals_df = partial_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, "_slice").drop("_slice")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join a skewed ``df`` to ``lookup_df``, which has one row per join key.

    Rows are salted with the hash of ``salt_cols``, and each lookup row is replicated for the salts its key has.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(SALT_BUCKETS))
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
