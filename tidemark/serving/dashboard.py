"""Dashboard panel datasets. Rolling metrics are always based on the full history, regardless of the selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import within_dates
from tidemark.operators import ranking

DEFAULT_SYMBOL_COUNT = 3


@dataclass(frozen=True)
class Selection:
    """Dashboard filters for symbols and an inclusive date range. ``None`` leaves a filter unset."""

    symbols: Sequence[str] | None = None
    first: date | None = None
    last: date | None = None


def _filter_by_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to rows matching ``symbols``, or to any non-null symbol if ``symbols`` is ``None``."""
    return df.filter(
        F.isnotnull("symbol")
        if symbols is None
        else F.col("symbol").isin(list(symbols))
    )


def apply_selection(mart: DataFrame, selection: Selection) -> DataFrame:
    """Filter the mart to the selected symbols and date range."""
    return _filter_by_symbols(mart, selection.symbols).filter(
        within_dates(selection.first, selection.last)
    )


def _get_distinct_symbols(assets: DataFrame) -> DataFrame:
    return assets.select("symbol").dropna().distinct()


def get_selected_assets(assets: DataFrame, selection: Selection) -> DataFrame:
    """Return the assets for the selected symbols, defaulting to the first few symbols in code point order."""
    symbols = selection.symbols
    if symbols is None:
        symbols = [
            row.symbol
            for row in _get_distinct_symbols(assets)
            .orderBy("symbol")
            .take(DEFAULT_SYMBOL_COUNT)
        ]
    return _filter_by_symbols(assets, symbols)


def filter_options(assets: DataFrame) -> DataFrame:
    """Return sorted symbols with a default flag and the mart's date bounds, using only the asset dimension."""
    return ranking.with_global_row_number(
        _get_distinct_symbols(assets), "symbol"
    ).withColumns(
        {
            "is_default": F.col("position") <= DEFAULT_SYMBOL_COUNT,
            "min_date": assets.agg(F.min("first_seen_date")).scalar(),
            "max_date": assets.agg(F.max("last_seen_date")).scalar(),
        }
    )


def get_latest_per_symbol(df: DataFrame) -> DataFrame:
    """Return each column's last non-null value per symbol, by date then asset. A row may mix dates and assets."""
    sort_key = F.struct("date", "asset_id")
    aggs = [
        F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in df.columns
        if name != "symbol"
    ]
    return df.groupBy("symbol").agg(*aggs)


def headline_figures(latest_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_latest_per_symbol`` into one KPI row, or no rows if it is empty.

    ``top_symbol`` is the first symbol in sort order, not the best performer.
    """
    kpis = latest_df.agg(
        F.min("symbol").alias("top_symbol"),
        F.min_by("return_1d", "symbol").alias("top_return_1d"),
        F.avg("volatility_30d").alias("avg_volatility_30d"),
        F.avg("fear_greed").alias("avg_fear_greed"),
        F.count_if(F.col("volatility_regime") == "EXTREME").alias("extreme_count"),
    )
    return kpis.filter(F.isnotnull("top_symbol"))


def drawdown_ranking(latest_df: DataFrame) -> DataFrame:
    """Rank symbols by their latest drawdown, deepest first. Ties share a rank."""
    drawdowns = latest_df.select("symbol", "date", "max_drawdown_30d")
    return ranking.with_global_rank(
        drawdowns, "max_drawdown_30d", "symbol"
    ).withColumnRenamed("rank", "risk_rank")


def price_volatility_series(df: DataFrame) -> DataFrame:
    """Return the close price and 30-day volatility time series for each symbol."""
    return df.select("symbol", "asset_id", "date", "close", "volatility_30d")


def regime_timeline(df: DataFrame) -> DataFrame:
    """Return the daily volatility regime for each symbol."""
    return df.select("symbol", "asset_id", "date", "volatility_regime")


def get_sentiment_return_points(df: DataFrame) -> DataFrame:
    """Return the points for the sentiment vs. return chart, dropping rows with nulls."""
    return df.select("symbol", "asset_id", "date", "fear_greed", "return_1d").dropna()


def table_view(df: DataFrame) -> DataFrame:
    """Build the table panel, with rows numbered newest first for pagination."""
    return ranking.with_global_row_number(
        df.drop("name"), F.desc("date"), "symbol", "asset_id"
    ).select(
        "position",
        "date",
        "symbol",
        "asset_id",
        "close",
        "return_1d",
        "volatility_7d",
        "volatility_30d",
        "max_drawdown_30d",
        "volatility_regime",
        "fear_greed",
    )


def get_scatter_population(mart: DataFrame) -> DataFrame:
    """Select the scatter plot columns from mart rows with non-null sentiment and regime."""
    points = mart.select(
        "asset_id", "date", "symbol", "fear_greed", "return_1d", "volatility_regime"
    )
    return points.filter(F.isnotnull("fear_greed") & F.isnotnull("volatility_regime"))


def sample_by_regime(population: DataFrame, per_regime: int = 500) -> DataFrame:
    """Take a sample stratified by regime for plotting, weighting each point by the number of rows it represents.

    Rows are sampled by a hash of their key, so the plotted points are stable across refreshes.
    """
    key_hash = F.sha2(F.concat_ws("|", "asset_id", F.col("date").cast("string")), 256)
    sample = ranking.top_per_group(
        population.withColumn("ticket", key_hash),
        ["volatility_regime"],
        per_regime,
        "ticket",
    )
    row_count = F.count("*")
    weights = population.groupBy("volatility_regime").agg(
        (row_count / F.least(row_count, F.lit(per_regime))).alias("weight")
    )
    # The weights have only one row per regime, so they are safe to broadcast.
    return sample.join(F.broadcast(weights), "volatility_regime").select(
        *population.columns, "weight"
    )
