"""Exchange trade validation, deduplication, outlier screening and daily price bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.market import is_positive
from tidemark.functions.times import interval_literal
from tidemark.operators.frames import union_all
from tidemark.operators.ranking import with_chunked_window

TRADE_SOURCE = "trade_feed"
MAX_DELAY = timedelta(hours=1)

OK = "OK"
INVALID = "INVALID"
OFF_MARKET = "OFF_MARKET"


def is_valid_trade() -> Column:
    """Check that a trade's price and quantity are finite and positive."""
    return is_positive(F.col("price")) & is_positive(F.col("quantity"))


def is_late() -> Column:
    """Check whether a trade arrived too long after execution to be included in a live bar."""
    return F.col("received_at") > F.col("traded_at") + interval_literal(MAX_DELAY)


def filter_valid_ticks(ticks_df: DataFrame) -> DataFrame:
    """Keep the valid ticks, including duplicates, and add their trade ``date``."""
    return ticks_df.filter(is_valid_trade()).withColumn(
        "date", F.col("traded_at").cast("date")
    )


def distinct_valid_trades(ticks_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid trades with their id, asset, timestamp, ``date`` and ``columns``.

    The feed delivers at least once and duplicates are identical, so a plain ``distinct`` removes them. The shuffle is
    partitioned by trade rather than by asset, and includes only the selected columns.
    """
    return (
        filter_valid_ticks(ticks_df)
        .select("trade_id", "asset_id", "traded_at", "date", *columns)
        .distinct()
    )


def notional() -> Column:
    """Return the dollar value of a trade."""
    return F.col("price") * F.col("quantity")


def tick_struct() -> Column:
    """Return a struct that sorts in trade order, so ``min`` and ``max`` give a group's first and last trade."""
    return F.struct("traded_at", "trade_id", "price")


def daily_bars(ticks_df: DataFrame) -> DataFrame:
    """Aggregate OHLC and notional volume per asset and day across venues, timestamped with the last ``received_at``."""
    return (
        distinct_valid_trades(ticks_df, "price", "quantity", "received_at")
        .groupBy("asset_id", "date")
        .agg(
            F.min(tick_struct())["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(tick_struct())["price"].alias("close"),
            F.sum(notional()).alias("volume"),
            F.count("*").alias("trades"),
            F.max("received_at").alias("_ingested_at"),
        )
        .withColumn("_source", F.lit(TRADE_SOURCE))
    )


def screen_trades(
    ticks_df: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 3,
    max_factor: float = 2.0,
) -> DataFrame:
    """Deduplicate trades and add a ``status`` and the ``reference_price`` used to detect outliers.

    The reference is the median price of the asset's ``window_radius`` valid trades on each side, and requires at least
    ``min_neighbours`` of them. A trade is off-market if its price is more than ``max_factor`` times higher or lower.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        prices = [
            F.lag("price", offset).over(window)
            for offset in range(-window_radius, window_radius + 1)
            if offset
        ]
        neighbour_count = sum(price.isNotNull().cast("int") for price in prices)
        return {
            "around": F.sort_array(F.array(*prices), asc=False),
            "known": neighbour_count,
        }

    is_valid = is_valid_trade().eqNullSafe(True)
    price = F.col("price")
    neighbour_count = F.col("known")
    valid_df = with_chunked_window(
        ticks_df.filter(is_valid).distinct(),
        ["asset_id"],
        ["traded_at", "trade_id"],
        window_radius,
        build_neighbour_columns,
    )
    median_low, median_high = (
        F.get("around", F.shiftright(count, 1))
        for count in (neighbour_count, neighbour_count - 1)
    )
    reference_price = F.when(
        neighbour_count >= min_neighbours, median_low / 2 + median_high / 2
    )
    status = F.when(
        (price > reference_price * max_factor) | (price < reference_price / max_factor),
        OFF_MARKET,
    ).otherwise(OK)
    screened_df = valid_df.select(
        *ticks_df.columns,
        reference_price.alias("reference_price"),
        status.alias("status"),
    )
    return union_all(
        [
            screened_df,
            ticks_df.filter(~is_valid).distinct().withColumn("status", F.lit(INVALID)),
        ]
    )
