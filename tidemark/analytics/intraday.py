"""Liquidity and volatility metrics from exchange trades.

Trades can be heavily skewed towards one asset, so no window function here runs over all of an asset's trades.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import market, times
from tidemark.operators import features
from tidemark.operators.series import coalesce_batches
from tidemark.operators.trades import (
    notional,
    tick_struct,
    filter_valid_ticks,
    distinct_valid_trades,
)
from tidemark.schemas import ASSET_DAY_KEY, build_schema

HOURLY_FRAME_ROWS = 24

_RUN_SUMMARY_SCHEMA = build_schema(
    build_schema(
        trade_id="bigint",
        asset_id="string",
        traded_at="timestamp_ntz",
        date="date",
        price="double",
    ),
    build_schema(last_traded_at="timestamp_ntz", last_price="double"),
    build_schema(
        returns="bigint", squares="double", largest="double", longest="double"
    ),
)


def filter_to_traded_days(prices_df: DataFrame, ticks_df: DataFrame) -> DataFrame:
    """Filter RAW or staged prices to dates with valid trades. The broadcast is bounded at one row per date."""
    return prices_df.join(
        F.broadcast(filter_valid_ticks(ticks_df).select("date").distinct()),
        "date",
        "left_semi",
    )


def compute_liquidity(ticks_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute notional, VWAP, buy share, venue concentration and turnover per asset and day."""
    per_venue_df = (
        distinct_valid_trades(ticks_df, "price", "quantity", "venue", "side")
        .groupBy(*ASSET_DAY_KEY, "venue")
        .agg(
            F.count("*").alias("trades"),
            F.sum(notional()).alias("notional"),
            F.sum("quantity").alias("quantity"),
            F.sum(F.when(F.col("side") == "buy", notional()).otherwise(0.0)).alias(
                "bought"
            ),
        )
    )
    venue_sort_key = F.when(F.isnotnull("venue"), F.struct(-F.col("trades"), "venue"))
    daily_df = per_venue_df.groupBy(*ASSET_DAY_KEY).agg(
        F.sum("trades").alias("trades"),
        F.sum("notional").alias("notional"),
        F.try_divide(F.sum("notional"), F.sum("quantity")).alias("vwap"),
        F.try_divide(F.sum("bought"), F.sum("notional")).alias("buy_share"),
        F.min(venue_sort_key)["venue"].alias("top_venue"),
        F.count("venue").cast("int").alias("venues"),
    )
    turnover = F.when(F.col("market_cap") > 0, F.col("notional") / F.col("market_cap"))
    return daily_df.join(prices_df, list(ASSET_DAY_KEY), "left").select(
        *daily_df.columns, "close", turnover.alias("turnover")
    )


def compute_hourly_features(ticks_df: DataFrame) -> DataFrame:
    """Compute log return, rolling volatility and drawdown from each hour's last trade.

    Duplicate trades cannot change the hourly close, so no deduplication is needed.
    """
    closes_df = (
        filter_valid_ticks(ticks_df)
        .groupBy(
            "asset_id",
            times.tumbling_window_start(F.col("traded_at"), minutes=60).alias(
                "hour_start"
            ),
        )
        .agg(F.max(tick_struct())["price"].alias("close"))
    )
    close = F.col("close")
    rolling_window = features.trailing_window(HOURLY_FRAME_ROWS, "hour_start")
    returns_df = closes_df.withColumn(
        "log_return",
        F.log(close / F.lag(close).over(features.asset_window("hour_start"))),
    )
    return returns_df.withColumns(
        {
            "volatility_24h": F.stddev_samp("log_return").over(rolling_window),
            "drawdown_24h": market.drawdown(close, F.max(close).over(rolling_window)),
        }
    )


def realized_volatility(ticks_df: DataFrame) -> DataFrame:
    """Compute daily realized volatility, maximum absolute return and longest gap between consecutive trades.

    Range partitioning balances the trades across tasks, even when many share a timestamp. Each task aggregates its
    contiguous runs of trades for the same asset and day. The return at each run boundary is then computed from the
    previous run's last price.
    """
    sort_keys = ("asset_id", "traded_at", "trade_id")
    sorted_df = (
        distinct_valid_trades(ticks_df, "price")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    asset_window = Window.partitionBy("asset_id").orderBy("traded_at", "trade_id")
    runs_df = sorted_df.mapInArrow(_summarise_runs, _RUN_SUMMARY_SCHEMA).withColumns(
        {
            "move": F.abs(
                F.log(F.col("price") / F.lag("last_price").over(asset_window))
            ),
            "pause": times.seconds_between(
                F.lag("last_traded_at").over(asset_window), F.col("traded_at")
            ),
        }
    )
    return_count = F.sum("returns") + F.count("pause")
    metrics = {
        "realized_volatility": F.sqrt(
            F.sum(F.col("squares") + F.zeroifnull(F.pow("move", 2)))
        ),
        "max_abs_return": F.max(F.greatest("largest", "move")),
        "longest_pause_seconds": F.max(F.greatest("longest", "pause")),
    }
    return runs_df.groupBy(*ASSET_DAY_KEY).agg(
        return_count.alias("returns"),
        *[
            F.when(return_count > 0, metric).alias(name)
            for name, metric in metrics.items()
        ],
    )


def _summarise_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first trade, last timestamp and price, and partial aggregates for each contiguous asset-day run."""
    for batch in coalesce_batches(batches):
        prices = batch["price"].to_numpy()
        timestamps = batch["traded_at"].to_numpy()
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ASSET_DAY_KEY
        ]
        run_starts = np.flatnonzero(np.append(True, pc.or_(*key_changes)))
        run_ends = np.append(run_starts[1:], len(prices)) - 1
        abs_returns = np.append(0.0, np.abs(np.log(prices[1:] / prices[:-1])))
        gap_seconds = np.append(0.0, np.diff(timestamps) / np.timedelta64(1, "s"))
        abs_returns[run_starts] = gap_seconds[run_starts] = 0.0
        aggregates = [
            np.add.reduceat(abs_returns**2, run_starts),
            np.maximum.reduceat(abs_returns, run_starts),
            np.maximum.reduceat(gap_seconds, run_starts),
        ]
        boundary_columns = [
            *batch.take(run_starts).columns,
            timestamps[run_ends],
            prices[run_ends],
        ]
        yield pa.record_batch(
            [*boundary_columns, run_ends - run_starts, *aggregates],
            names=_RUN_SUMMARY_SCHEMA.names,
        )
