"""Queries that fit statistical and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.analytics.correlation import CorrelationPeriod
from tidemark.models import factor, garch, regression, segments
from tidemark.plans import train
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData


def volatility_forecast(
    spark: SparkSession, folder: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model that predicts next week's volatility, and score the rows from ``cutoff`` onward."""
    data = MarketData(spark, folder)
    return train.train_volatility_forecast(data.new_lake(), data.risk(), cutoff).rows


def regime_forecast(
    spark: SparkSession, folder: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model of week-ahead regime probabilities, and score the rows from ``cutoff`` onward."""
    data = MarketData(spark, folder)
    return train.train_regime_forecast(data.new_lake(), data.risk(), cutoff).rows


def sentiment_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress next-day return on sentiment, current return and volatility for each regime."""
    data = MarketData(spark, folder)
    return regression.fit_next_return_model(data.risk(), data.sentiment())


def garch_volatility_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH model to each asset's returns and forecast next-day volatility."""
    return garch.fit_volatility(MarketData(spark, folder).closes())


def market_factor(
    spark: SparkSession, folder: str, period: CorrelationPeriod = defaults.QUARTER
) -> DataFrame:
    """Estimate the common factor in asset returns and each asset's factor loading."""
    return factor.fit_market_factor(MarketData(spark, folder).closes(), period)


def cluster_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster assets into four risk profiles by typical volatility, drawdown and fraction of up days."""
    return segments.with_cluster(
        segments.risk_profiles(MarketData(spark, folder).risk())
    )


def learned_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit hidden market states and their transitions from returns and sentiment, and label every asset-day."""
    data = MarketData(spark, folder)
    return train.train_state_model(data.new_lake(), data.closes(), data.sentiment())


def market_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a multivariate anomaly model on price, volume, market cap and sentiment, and score every asset-day."""
    data = MarketData(spark, folder)
    return train.score_anomalies(
        data.new_lake(), data.prices(through="market_cap"), data.sentiment()
    )
