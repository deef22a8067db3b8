"""Queries for the dashboard panels and post-load summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import scratch
from tidemark.operators import curated, features
from tidemark.plans import serve
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.serving import dashboard, summaries
from tidemark.serving.dashboard import Selection

UNFILTERED_SELECTION = Selection()


def _load_selected_rows(
    spark: SparkSession, folder: str, selection: Selection
) -> DataFrame:
    return dashboard.apply_selection(
        MarketData(spark, folder).mart(selection.first, selection.last), selection
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED_SELECTION
) -> DataFrame:
    """Write every panel's data for a selection (the first few symbols by default) and return the table panel."""
    data = MarketData(spark, folder)
    return serve.refresh_from_staged(
        data.new_lake(), data.prices(), data.sentiment(), selection
    )["table_view"]


def dash_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filter options: sorted symbols, the default selection and the date bounds."""
    return dashboard.filter_options(
        scratch.materialize(MarketData(spark, folder).assets())
    )


def dash_latest(
    spark: SparkSession, folder: str, selection: Selection = defaults.QUARTER_SELECTION
) -> DataFrame:
    """Return the latest non-null value of each mart column per symbol."""
    return dashboard.get_latest_per_symbol(
        _load_selected_rows(spark, folder, selection)
    )


def dash_kpis(
    spark: SparkSession, folder: str, selection: Selection = defaults.QUARTER_SELECTION
) -> DataFrame:
    """Compute the four KPIs: top asset, mean volatility, mean sentiment and count of assets in the extreme regime."""
    return dashboard.headline_figures(dash_latest(spark, folder, selection))


def dash_drawdown(
    spark: SparkSession, folder: str, selection: Selection = defaults.QUARTER_SELECTION
) -> DataFrame:
    """Rank symbols by their latest drawdown from the rolling peak, deepest first."""
    return dashboard.drawdown_ranking(dash_latest(spark, folder, selection))


def dash_price_vol_series(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED_SELECTION
) -> DataFrame:
    """Return the close price and 30-day volatility time series for each symbol."""
    return dashboard.price_volatility_series(
        _load_selected_rows(spark, folder, selection)
    )


def dash_regime_timeline(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED_SELECTION
) -> DataFrame:
    """Return the daily volatility regime for each symbol."""
    return dashboard.regime_timeline(_load_selected_rows(spark, folder, selection))


def dash_sentiment_vs_return(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED_SELECTION
) -> DataFrame:
    """Return all points for the sentiment vs. daily return chart."""
    return dashboard.get_sentiment_return_points(
        _load_selected_rows(spark, folder, selection)
    )


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of sentiment vs. return points, stratified by regime."""
    return dashboard.sample_by_regime(
        scratch.materialize(
            dashboard.get_scatter_population(MarketData(spark, folder).mart())
        )
    )


def regime_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the asset-days in each volatility regime."""
    return summaries.regime_counts(MarketData(spark, folder).risk())


def rows_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged price rows per ticker symbol."""
    return summaries.rows_per_symbol(MarketData(spark, folder).prices(through="symbol"))


def mart_latest_rows(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the most recent mart rows with a non-null regime."""
    prices = features.prune_for_latest_rows(MarketData(spark, folder).prices(), count)
    return summaries.get_latest_mart_rows(
        features.with_risk(curated.with_current_labels(prices)), count
    )


def fact_latest_rows(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the most recent rows of the wide fact table."""
    closes = features.prune_for_latest_rows(MarketData(spark, folder).closes(), count)
    return summaries.get_latest_fact_rows(features.with_risk(closes), count)
