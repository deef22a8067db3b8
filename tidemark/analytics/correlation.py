"""Pairwise correlation of asset returns.

Exact results require comparing every pair of assets with enough overlapping days. To avoid materializing a row per
pair, assets are sorted by date range and split into blocks of bounded size. Each pair of blocks with enough overlap
forms a tile of the correlation matrix, which one task computes by matrix multiplication and reduces to a few rows
per asset.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.analytics.correlation_tiles import (
    ReturnsBlock,
    best_partners,
    linked_assets,
)
from tidemark.functions.statistics import varies
from tidemark.operators import features
from tidemark.operators.components import with_component
from tidemark.operators.frames import union_all
from tidemark.operators.ranking import top_per_group, with_global_row_number
from tidemark.operators.series import collect_series
from tidemark.operators.skew import with_group_totals

# Each asset is shuffled once per block, so use the largest blocks that still keep the cluster fully utilised.
BLOCK_SIZES = (512, 16_384)
_TILES_PER_CORE = 3


@dataclass(frozen=True)
class CorrelationPeriod:
    """Inclusive date range for correlating returns, and the minimum number of overlapping days per pair."""

    first: date
    last: date
    min_days: int = 30

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1


def build_return_series(prices_df: DataFrame, period: CorrelationPeriod) -> DataFrame:
    """Collect the log returns of each asset with at least ``period.min_days`` returns in the period.

    ``day`` holds each return's offset from the period start, and ``varies`` flags non-constant series.
    """
    returns_df = (
        features.with_returns(prices_df.filter(F.col("date") <= period.last))
        .withColumn("day", F.datediff("date", F.lit(period.first)))
        .filter((F.col("day") >= 0) & F.isnotnull("log_return_1d"))
    )
    series_df = collect_series(
        returns_df,
        ["day", "log_return_1d"],
        varies(F.col("log_return_1d")).alias("varies"),
    )
    return scratch.materialize(
        series_df.filter(F.size("day") >= period.min_days).drop("date")
    )


def assign_tiles(
    series_df: DataFrame, min_days: int, block_sizes: tuple[int, int] = BLOCK_SIZES
) -> DataFrame:
    """Assign each non-constant series to a ``block`` and replicate it to every ``tile`` involving that block.

    A tile pairs ``block`` with an ``other`` block whose date range overlaps it by at least ``min_days``.
    """
    series_df = series_df.filter("varies").drop("varies")
    num_assets = series_df.count()
    num_cores = series_df.sparkSession.sparkContext.defaultParallelism
    max_blocks, min_blocks = (math.ceil(num_assets / size) for size in block_sizes)
    num_blocks = max(
        1, min_blocks, min(max_blocks, math.isqrt(2 * _TILES_PER_CORE * num_cores) + 1)
    )

    first_day = F.array_min("day")
    last_day = F.array_max("day")
    block_id = F.floor((F.col("position") - 1) * num_blocks / max(num_assets, 1)).cast(
        "int"
    )
    blocked_df = (
        with_global_row_number(series_df, first_day, last_day, "asset_id")
        .withColumn("block", block_id)
        .drop("position")
    )
    block_bounds = sorted(
        blocked_df.groupBy("block").agg(F.min(first_day), F.max(last_day)).collect()
    )
    starts, ends = (
        F.lit(np.array([bounds[index] for bounds in block_bounds], np.int32))
        for index in (1, 2)
    )

    def has_min_overlap(other_block: Column) -> Column:
        block = F.col("block")
        return (
            F.least(ends[block], ends[other_block])
            - F.greatest(starts[block], starts[other_block])
            + 1
            >= min_days
        )

    low_block = F.least("block", "other")
    high_block = F.greatest("block", "other").cast("bigint")
    return (
        blocked_df.withColumn(
            "other",
            F.explode(
                F.filter(F.sequence(F.lit(0), F.lit(num_blocks - 1)), has_min_overlap)
            ),
        )
        .withColumn("tile", (high_block * (high_block + 1) / 2 + low_block).cast("int"))
        .repartitionById(num_blocks * (num_blocks + 1) // 2, "tile")
    )


def _apply_per_tile(
    series_df: DataFrame,
    period: CorrelationPeriod,
    reduce_tile: Callable[[ReturnsBlock, ReturnsBlock], pa.Table],
    schema: str,
    block_sizes: tuple[int, int],
) -> DataFrame:
    day_count = period.day_count

    def process_tile(tile: pa.Table) -> pa.Table:
        left = ReturnsBlock.of(
            tile.filter(pc.field("block") <= pc.field("other")), day_count
        )
        if tile["block"][0] == tile["other"][0]:
            return reduce_tile(left, left)
        return reduce_tile(
            left,
            ReturnsBlock.of(
                tile.filter(pc.field("block") > pc.field("other")), day_count
            ),
        )

    return (
        assign_tiles(series_df, period.min_days, block_sizes)
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def find_most_correlated(
    prices_df: DataFrame,
    period: CorrelationPeriod,
    count: int = 3,
    block_sizes: tuple[int, int] = BLOCK_SIZES,
) -> DataFrame:
    """Return each asset's ``count`` most correlated assets, comparing returns on their common dates."""
    candidates_df = _apply_per_tile(
        build_return_series(prices_df, period),
        period,
        partial(best_partners, min_days=period.min_days, count=count),
        "asset_id string, other_asset_id string, common_days int, correlation double, rounded double",
        block_sizes,
    )
    return top_per_group(
        candidates_df, ["asset_id"], count, F.desc("rounded"), "other_asset_id"
    ).select("asset_id", "position", "other_asset_id", "common_days", "correlation")


def find_correlation_clusters(
    prices_df: DataFrame,
    period: CorrelationPeriod,
    threshold: float = 0.7,
    block_sizes: tuple[int, int] = BLOCK_SIZES,
) -> DataFrame:
    """Cluster assets into connected components, with an edge for each correlation of at least ``threshold``.

    ``links`` is the asset's degree in that graph.
    """
    series_df = build_return_series(prices_df, period)
    links_df = scratch.materialize(
        _apply_per_tile(
            series_df,
            period,
            partial(linked_assets, min_days=period.min_days, threshold=threshold),
            "asset_id string, anchor string, links bigint",
            block_sizes,
        )
    )
    vertices = union_all([series_df.select("asset_id"), links_df]).groupBy("asset_id")
    vertices = vertices.agg(F.zeroifnull(F.sum("links")).alias("links"))
    clustered_df = with_component(
        vertices, "asset_id", links_df.select("asset_id", "anchor"), "cluster_id"
    )
    return with_group_totals(
        clustered_df, ["cluster_id"], "asset_id", cluster_size=(F.sum, F.lit(1))
    ).select("asset_id", "cluster_id", "cluster_size", "links")
