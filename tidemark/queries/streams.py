"""Streaming queries. Each processes all available input and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators import curated
from tidemark.queries.market_data import MarketData
from tidemark.sources.lake import MART_VOLATILITY, RAW_PRICES, STG_PRICES
from tidemark.streaming import landing, prices, regimes, sentiment, trades


def stream_ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed price API responses into RAW exactly once per data point, quarantining failed responses."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    prices.ingest_prices(lake, data)
    return (
        lake.table(RAW_PRICES)
        .read(bookkeeping=True)
        .select("fetch_id", "point_no", *schemas.RAW_PRICES.names)
    )


def stream_stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming RAW rows into staged prices, keeping the latest valid record per asset and day."""
    lake = MarketData(spark, folder).lake_over_inputs()
    prices.stage_prices(lake)
    return (
        lake.table(STG_PRICES)
        .read(bookkeeping=True)
        .select(*schemas.STAGED_PRICES.names, "_ingested_at")
    )


def stream_ingest_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two-hour null check continuously on incoming RAW prices."""
    lake = MarketData(spark, folder).lake_over_inputs()
    prices.monitor_ingest(lake)
    return lake.read(prices.INGEST_MONITOR)


def stream_regime_state(spark: SparkSession, folder: str) -> DataFrame:
    """Update each asset's current volatility, drawdown and regime as prices and corrections arrive."""
    lake = MarketData(spark, folder).lake_over_inputs()
    regimes.track_regimes(lake)
    return regimes.current_regimes(lake)


def stream_sentiment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the price and sentiment streams on date, matching records ingested around the same time."""
    lake = MarketData(spark, folder).lake_over_inputs()
    sentiment.join_sentiment(lake)
    return sentiment.current_pairs(lake)


def stream_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly bars from the trade feed, deduplicating messages and quarantining very late trades."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    trades.build_hourly_bars(lake, data)
    return lake.read(trades.HOURLY_BARS)


def stream_drawdown_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise one alert per asset and day when a trade price falls 20% below the asset's rolling peak."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    trades.raise_drawdown_alerts(lake, data, data.closes())
    return lake.read(trades.DRAWDOWN_ALERTS)


def stream_trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each asset's trades into sessions to detect trading halts and feed outages."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    trades.track_sessions(lake, data)
    return trades.current_sessions(lake)


def stream_landing_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Process landed API responses through all layers on top of the RAW history and return the mart with batch IDs."""
    data = MarketData(spark, folder)
    lake = data.loaded_lake()
    landing.landing_to_mart(lake, data)
    return curated.with_batch_ids(lake.read(MART_VOLATILITY), lake.read(STG_PRICES))
