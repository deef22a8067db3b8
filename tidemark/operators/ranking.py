"""Global row numbering and ranking without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.operators.skew import with_group_totals

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_BITS = 33


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number in the given order.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    Only those sizes are collected to the driver. The checkpoint fixes the partitioning so that task retries cannot
    change the numbering.
    """
    numbered_df = scratch.checkpoint(
        df.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return numbered_df.withColumn(
        "position", partition_offset + F.col("position") % (1 << ROW_BITS)
    )


def with_chunked_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    chunk_rows: int = 20_000,
) -> DataFrame:
    """Add window columns that look at most ``overlap_rows`` rows back or ahead, splitting large groups across tasks.

    ``build_columns`` receives a window partitioned by ``keys`` and sorted by ``order_by``, which together should be
    unique per row. The sorted rows are split into equal chunks, each extended by ``overlap_rows`` on both sides.
    """
    position = F.col("position")
    own_chunk, first_chunk, last_chunk = (
        F.floor((position + offset) / chunk_rows)
        for offset in (0, -overlap_rows, overlap_rows)
    )
    chunked_df = with_global_row_number(df, *keys, *order_by).withColumn(
        "chunk", F.explode(F.sequence(first_chunk, last_chunk))
    )
    window = Window.partitionBy("chunk", *keys).orderBy(position)
    return (
        chunked_df.withColumns(dict(build_columns(window)))
        .filter(F.col("chunk") == own_chunk)
        .drop("position", "chunk")
    )


def exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of ``value_col`` per ``key``.

    A range sort avoids loading a whole group into one task. A hash of all columns breaks ties, spreading frequent
    values across tasks.
    """
    values_df = df.select(key, value_col, F.xxhash64("*").alias("tie")).filter(
        F.isnotnull(value_col)
    )
    numbered_df = with_global_row_number(values_df, key, value_col, "tie")
    endpoint_sum = F.min("position") + F.max("position")
    ranges_df = numbered_df.groupBy(key).agg(
        F.count("*").alias("count"), endpoint_sum.alias("ends")
    )
    middle_positions = F.explode(
        F.array(F.shiftright("ends", 1), F.shiftright(F.col("ends") + 1, 1))
    ).alias("position")
    middle_df = numbered_df.join(
        ranges_df.select("count", middle_positions), "position"
    )
    return middle_df.groupBy(key, "count").agg(F.avg(value_col).alias("median"))


def with_global_rank(df: DataFrame, value_col: str, unique_key: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a strictly lower ``value_col``. Nulls come last.

    ``unique_key`` spreads frequent values across tasks to avoid skew.
    """
    numbered_df = with_global_row_number(df, F.asc_nulls_last(value_col), unique_key)
    return with_group_totals(
        numbered_df, [value_col], unique_key, rank=(F.min, "position")
    ).drop("position")


def top(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows in order, with their ``position``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], count: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``count`` rows of each group with their ``position``.

    For ``count`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task shuffles only its local top
    rows per group, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)
