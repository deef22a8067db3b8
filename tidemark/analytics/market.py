"""Market-level analytics: the cap-weighted index, market breadth, asset betas and daily top movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.statistics import correlation, varies
from tidemark.operators import features
from tidemark.operators.ranking import top_per_group

INDEX_BASE = 100


def compute_weighted_returns(prices: DataFrame) -> DataFrame:
    """Compute one-day log returns, with the previous day's market cap as ``weight``."""
    weighted = prices.withColumn(
        "weight", F.lag("market_cap").over(features.asset_window())
    )
    return features.one_day_returns(weighted).select(
        "asset_id", "date", "log_return_1d", "weight"
    )


def _compute_index_returns(returns: DataFrame) -> DataFrame:
    weight = F.col("weight")
    return (
        returns.filter(weight > 0)
        .groupBy("date")
        .agg(
            F.count("*").alias("members"),
            (F.sum(weight * F.col("log_return_1d")) / F.sum(weight)).alias(
                "index_log_return"
            ),
            (F.max(weight) / F.sum(weight)).alias("top_weight_share"),
        )
    )


def compute_market_index(returns: DataFrame) -> DataFrame:
    """Compute the daily market index from the output of ``compute_weighted_returns``.

    The unpartitioned window for the index level runs after aggregation to one row per date.
    """
    level = INDEX_BASE * F.exp(F.sum("index_log_return").over(Window.orderBy("date")))
    return _compute_index_returns(returns).select(
        "date",
        "members",
        "index_log_return",
        level.alias("index_level"),
        "top_weight_share",
    )


def compute_betas(returns: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Compute each asset's beta, alpha and R-squared by OLS regression of its returns on the index return.

    ``returns`` is the output of ``compute_weighted_returns``.
    """
    asset_return = F.col("log_return_1d")
    index_return = F.col("index_log_return")
    return (
        features.join_daily_values(returns, _compute_index_returns(returns))
        .filter(index_return.isNotNull())
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                varies(index_return), F.regr_slope(asset_return, index_return)
            ).alias("beta"),
            F.when(
                varies(index_return), F.regr_intercept(asset_return, index_return)
            ).alias("alpha"),
            F.pow(correlation(asset_return, index_return), 2).alias("r_squared"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def top_movers(prices: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` gainers and losers by one-day return for each date."""
    daily_return = F.col("return_1d")
    direction = F.when(daily_return > 0, "UP").otherwise("DOWN")
    movers = (
        features.one_day_returns(prices)
        .filter(daily_return != 0)
        .withColumn("direction", direction)
    )
    return top_per_group(
        movers, ["date", "direction"], count, F.abs(daily_return).desc(), "asset_id"
    ).select("date", "direction", "position", "asset_id", "close", "return_1d")


def compute_market_breadth(risk: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Compute equal-weighted market breadth metrics per date and join the sentiment index."""
    change = F.col("change")
    daily_breadth = (
        risk.withColumn("change", F.col("close") - features.previous_day_value("close"))
        .groupBy("date")
        .agg(
            F.count("*").alias("assets"),
            F.count_if(change > 0).alias("advancing"),
            F.count_if(change < 0).alias("declining"),
            F.count_if(F.col("max_drawdown_30d") == 0).alias("at_peak"),
            F.avg(F.col("volatility_regime").isin("HIGH", "EXTREME").cast("int")).alias(
                "stressed_share"
            ),
        )
    )
    return features.with_sentiment(daily_breadth, sentiment)
