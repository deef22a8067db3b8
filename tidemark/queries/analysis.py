"""Risk, regime, sentiment, market and intraday analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import scratch
from tidemark.analytics import (
    correlation,
    identity,
    intraday,
    market,
    regimes,
    risk,
    sentiment,
)
from tidemark.analytics.correlation import CorrelationPeriod
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData


def regime_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration of each asset's volatility regime streaks."""
    return regimes.compute_regime_streaks(MarketData(spark, folder).risk())


def regime_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-to-day regime transition probabilities for each month."""
    return regimes.compute_regime_transitions(MarketData(spark, folder).risk())


def regime_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest exiting the market in HIGH and EXTREME regimes against buy-and-hold for each asset."""
    return regimes.backtest(MarketData(spark, folder).risk())


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily return quantiles per month and regime, as a market-wide value-at-risk table."""
    return regimes.compute_return_quantiles(MarketData(spark, folder).risk())


def peak_to_trough_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's maximum peak-to-trough drawdown, with peak, trough and recovery dates."""
    return risk.compute_max_drawdowns(MarketData(spark, folder).closes())


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted volatility and its regime per asset and day."""
    return risk.compute_ewma_regimes(MarketData(spark, folder).closes())


def var_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each asset's volatility-implied value at risk is breached at the expected rate."""
    return risk.backtest_value_at_risk(MarketData(spark, folder).risk())


def sentiment_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the sentiment index with each asset's same-day and next-day returns."""
    data = MarketData(spark, folder)
    return sentiment.compute_return_correlations(data.closes(), data.sentiment())


def returns_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily returns by sentiment class and volatility regime, with subtotals."""
    data = MarketData(spark, folder)
    return sentiment.aggregate_returns_by_class(data.risk(), data.sentiment())


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily index of all assets, weighted by the previous day's market capitalisation."""
    return market.compute_market_index(
        market.compute_weighted_returns(
            MarketData(spark, folder).prices(through="market_cap")
        )
    )


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise advancing, declining, at-peak and stressed assets per day, alongside the sentiment index."""
    data = MarketData(spark, folder)
    return market.compute_market_breadth(data.risk(), data.sentiment())


def asset_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's beta, alpha and R-squared against the market index."""
    returns = market.compute_weighted_returns(
        MarketData(spark, folder).prices(through="market_cap")
    )
    return market.compute_betas(scratch.materialize(returns))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten gainers and losers for each day."""
    return market.top_movers(MarketData(spark, folder).closes())


def correlated_assets(
    spark: SparkSession, folder: str, period: CorrelationPeriod = defaults.QUARTER
) -> DataFrame:
    """Find each asset's three most correlated peers by daily return."""
    return correlation.find_most_correlated(MarketData(spark, folder).closes(), period)


def correlation_clusters(
    spark: SparkSession, folder: str, period: CorrelationPeriod = defaults.QUARTER
) -> DataFrame:
    """Find connected components of assets linked by strongly correlated returns."""
    return correlation.find_correlation_clusters(
        MarketData(spark, folder).closes(), period
    )


def asset_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the asset ids that refer to the same token across migrations and renames."""
    return identity.resolve_asset_identities(MarketData(spark, folder).prices())


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realised volatility per asset from trade-to-trade returns."""
    return intraday.realized_volatility(MarketData(spark, folder).ticks())


def hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns, rolling volatility and drawdown at hourly frequency."""
    return intraday.compute_hourly_features(MarketData(spark, folder).ticks())
