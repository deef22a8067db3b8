"""Risk metrics computed over each asset's full history."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import market
from tidemark.operators import features

EWMA_DECAY = 0.94

# Lower bound on the EWMA weight within one block of rows, chosen to stay well clear of double underflow.
_MIN_BLOCK_WEIGHT = 1e-200


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery dates. Ties use the earliest date."""
    close = F.col("close")
    max_drawdown = F.col("worst")
    running_peak = F.max(
        F.struct(close, (-F.unix_date("date")).alias("earliness"), "date")
    ).over(features.expanding_window())
    drawdown = F.struct(
        market.drawdown(close, F.col("peak.close")).alias("depth"), "date", "peak"
    )
    is_recovered = (F.col("date") > max_drawdown["date"]) & (
        close >= max_drawdown["peak"]["close"]
    )
    return (
        prices.withColumn("peak", running_peak)
        .withColumn(
            "worst",
            F.min(F.when(close < F.col("peak.close"), drawdown)).over(
                features.full_history_window()
            ),
        )
        .groupBy("asset_id")
        .agg(
            F.zeroifnull(F.min(max_drawdown["depth"])).alias("max_drawdown"),
            F.min(max_drawdown["peak"]["date"]).alias("peak_date"),
            F.min(max_drawdown["date"]).alias("trough_date"),
            F.min(F.when(is_recovered, F.col("date"))).alias("recovery_date"),
        )
    )


def with_ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Add ``ewma_volatility`` with decay factor ``decay``, seeding the variance with the first squared return.

    Dividing each term by its row's weight turns the recursion into a cumulative sum. To avoid underflow on long
    histories, the weights reset in each block of rows, and each block carries over the previous block's final sum.
    The omitted older terms have weights below ``_MIN_BLOCK_WEIGHT``, which is negligible at double precision.
    """
    block_size = math.floor(math.log(_MIN_BLOCK_WEIGHT, decay))
    row_index = F.col("_index")
    weight = F.col("_weight")
    term = F.pow("log_return_1d", 2) * F.when(row_index == 1, 1.0).otherwise(1 - decay)
    block_window = Window.partitionBy(
        "asset_id", F.floor(row_index / block_size)
    ).orderBy("date")
    preceding_window = features.asset_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = F.last(
        F.when(row_index % block_size == block_size - 1, F.col("_own")),
        ignorenulls=True,
    ).over(preceding_window)
    return (
        returns.withColumn("_index", F.row_number().over(features.asset_window()) - 1)
        .withColumn("_weight", F.pow(decay, row_index % block_size + 1))
        .withColumn("_own", weight * F.sum(term / weight).over(block_window))
        .select(
            *returns.columns,
            F.sqrt(F.col("_own") + weight * F.zeroifnull(carryover)).alias(
                "ewma_volatility"
            ),
        )
    )


def compute_ewma_regimes(prices: DataFrame) -> DataFrame:
    """Compute EWMA volatility and its regime per asset and date. EWMA reacts faster than a fixed rolling window."""
    return with_ewma_volatility(features.with_returns(prices)).select(
        "asset_id",
        "date",
        "ewma_volatility",
        market.classify_regime(F.col("ewma_volatility")).alias("ewma_regime"),
    )


def backtest_value_at_risk(
    risk: DataFrame, confidence: float = 0.99, significance: float = 0.05
) -> DataFrame:
    """Count each asset's value at risk (VaR) breaches, estimating VaR from a full window ending the previous day.

    Kupiec's (1995) likelihood ratio test checks whether the breach rate is consistent with ``confidence``. If
    ``rejected`` is true, ``volatility_30d`` misstates the asset's tail risk.
    """
    has_full_window = (
        F.row_number().over(features.asset_window()) > features.LONG_FRAME_ROWS + 1
    )
    var_threshold = F.when(
        has_full_window,
        -NormalDist().inv_cdf(confidence)
        * features.previous_day_value("volatility_30d"),
    )
    days = F.col("days")
    breaches = F.col("breaches")
    rate = F.col("breach_rate")
    log_ratio_terms = [
        breaches * F.log(rate / (1 - confidence)),
        (days - breaches) * F.log((1 - rate) / confidence),
    ]
    return (
        risk.withColumn("limit", var_threshold)
        .filter(F.isnotnull("limit"))
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("log_return_1d") < F.col("limit")).alias("breaches"),
        )
        .withColumn("breach_rate", breaches / days)
        .withColumn("likelihood_ratio", 2 * sum(map(F.zeroifnull, log_ratio_terms)))
        .withColumn(
            "rejected",
            F.col("likelihood_ratio") > NormalDist().inv_cdf(significance / 2) ** 2,
        )
    )
