"""Mergeable trade aggregates: hourly bars, drawdown alerts and trading sessions.

Each merge function combines stored aggregates with trades that have not been aggregated yet. The result is independent
of how the trades are batched or ordered, so a stream can process arbitrarily late trades.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import market, times
from tidemark.operators import features
from tidemark.operators.frames import union_all
from tidemark.operators.skew import salted_join
from tidemark.operators.trades import is_late, notional, tick_struct
from tidemark.schemas import ASSET_DAY_KEY

DRAWDOWN_ALERT_THRESHOLD = -0.2
SESSION_GAP_MINUTES = 30


def merge_bars(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Merge trades into hourly bars with ``first_tick`` and ``last_tick``. Late trades only affect ``late_trades``."""
    on_time = ~is_late()
    price_exprs = dict.fromkeys(
        ("first_tick", "last_tick"), tick_struct()
    ) | dict.fromkeys(("high", "low"), F.col("price"))
    single_trade_bars = trades.select(
        "asset_id",
        times.tumbling_window_start(F.col("traded_at"), minutes=60).alias("hour_start"),
        *[
            F.when(on_time, value).alias(name)
            for name, value in {**price_exprs, "volume": notional()}.items()
        ],
        on_time.cast("bigint").alias("trades"),
        (~on_time).cast("bigint").alias("late_trades"),
    )
    return (
        single_trade_bars.union(bars.select(single_trade_bars.columns))
        .groupBy("asset_id", "hour_start")
        .agg(
            *[F.min(name).alias(name) for name in ("first_tick", "low")],
            *[F.max(name).alias(name) for name in ("last_tick", "high")],
            *[F.sum(name).alias(name) for name in ("volume", "trades", "late_trades")],
        )
        .withColumns(
            {"open": F.col("first_tick.price"), "close": F.col("last_tick.price")}
        )
    )


def compute_peak_periods(prices: DataFrame) -> DataFrame:
    """Compute each staged row's rolling peak, effective from the next day through the date of the asset's next row."""
    return prices.select(
        "asset_id",
        F.date_add("date", 1).alias("first_day"),
        F.coalesce(F.lead("date").over(features.asset_window()), F.lit(date.max)).alias(
            "last_day"
        ),
        F.max("close")
        .over(features.trailing_window(features.LONG_FRAME_ROWS))
        .alias("peak"),
    )


def compute_daily_lows(trades: DataFrame) -> DataFrame:
    """Return the minimum trade ``price`` per asset and day."""
    return trades.groupBy(*ASSET_DAY_KEY).agg(F.min("price").alias("price"))


def _is_breach() -> Column:
    return market.drawdown(F.col("price"), F.col("peak")) <= DRAWDOWN_ALERT_THRESHOLD


def find_breach_days(daily_lows: DataFrame, peaks: DataFrame) -> DataFrame:
    """Return the asset-days whose low reaches ``DRAWDOWN_ALERT_THRESHOLD`` from the effective peak, with that ``peak``.

    Unions the daily lows with the peak periods and forward-fills the peak to avoid a range join.
    """
    relevant_peaks = peaks.filter(
        F.col("last_day") >= daily_lows.agg(F.min("date")).scalar()
    )
    return (
        union_all([relevant_peaks.withColumnRenamed("first_day", "date"), daily_lows])
        .withColumn(
            "peak",
            F.last("peak", ignorenulls=True).over(
                Window.partitionBy("asset_id").orderBy("date")
            ),
        )
        .filter(_is_breach())
        .select(*ASSET_DAY_KEY, "peak")
    )


def find_breaching_trades(trades: DataFrame, breach_days: DataFrame) -> DataFrame:
    """Return the trades that breach the threshold on ``breach_days``, using a salted join for skewed asset-days."""
    return salted_join(trades, breach_days, ASSET_DAY_KEY, ["trade_id"]).filter(
        _is_breach()
    )


def merge_alerts(alerts: DataFrame, new_breaches: DataFrame) -> DataFrame:
    """Merge new breaches into one alert per asset and day, with the earliest breach and the total breach count."""
    return (
        union_all([alerts, new_breaches.withColumn("breaches", F.lit(1))])
        .groupBy(*ASSET_DAY_KEY)
        .agg(
            F.min(F.struct("traded_at", "trade_id", "price", "peak")).alias("earliest"),
            F.sum("breaches").alias("breaches"),
        )
        .select(*ASSET_DAY_KEY, "earliest.*", "breaches")
    )


def merge_partial_sessions(partial_sessions: DataFrame, trades: DataFrame) -> DataFrame:
    """Merge trades into one partial session per asset and tumbling window of ``SESSION_GAP_MINUTES``."""
    bounds = dict.fromkeys(("session_start", "session_end"), F.col("traded_at"))
    single_trade_sessions = trades.withColumns(
        {**bounds, "trades": F.lit(1), "notional": notional()}
    ).select(partial_sessions.columns)
    window_start = times.tumbling_window_start(
        F.col("session_start"), SESSION_GAP_MINUTES
    )
    return _aggregate_partial_sessions(
        partial_sessions.union(single_trade_sessions).withColumn("slot", window_start),
        "slot",
    )


def sessionize(partial_sessions: DataFrame) -> DataFrame:
    """Combine each asset's partial sessions, starting a new session after a gap of more than ``SESSION_GAP_MINUTES``.

    The window function processes at most a few dozen rows per asset and day, regardless of trade volume.
    """
    window = features.asset_window("session_start")
    gap = times.interval_literal(timedelta(minutes=SESSION_GAP_MINUTES))
    with_gap_flag = partial_sessions.withColumn(
        "paused", F.col("session_start") > F.lag("session_end").over(window) + gap
    )
    return _aggregate_partial_sessions(
        with_gap_flag.withColumn("session", F.count_if("paused").over(window)),
        "session",
    )


def _aggregate_partial_sessions(
    partial_sessions: DataFrame, group_key: str
) -> DataFrame:
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    totals = [F.sum(name).alias(name) for name in ("trades", "notional")]
    return (
        partial_sessions.groupBy("asset_id", group_key)
        .agg(*bounds, *totals)
        .drop(group_key)
    )
