"""Volatility regime analytics: streaks, transition probabilities, return quantiles and a strategy backtest."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.market import drawdown
from tidemark.operators import features

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def _month_start() -> Column:
    return F.trunc("date", "month").alias("month_start")


def compute_regime_streaks(risk: DataFrame) -> DataFrame:
    """Summarise each asset's streaks of consecutive rows in the same regime. Date gaps do not end a streak."""
    return (
        features.with_run_number(
            risk.filter(F.isnotnull("volatility_regime")), "volatility_regime"
        )
        .groupBy("asset_id", "run", "volatility_regime")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("row_count"),
            F.max("volatility_30d").alias("peak_volatility_30d"),
        )
        .select(
            "asset_id",
            "start_date",
            "end_date",
            "volatility_regime",
            "row_count",
            "peak_volatility_30d",
            F.lead("volatility_regime")
            .over(features.asset_window("start_date"))
            .alias("next_regime"),
        )
    )


def compute_regime_transitions(risk: DataFrame) -> DataFrame:
    """Compute day-to-day regime transition counts and probabilities per month."""
    from_regime_window = Window.partitionBy("month_start", "from_regime")
    return (
        risk.select(
            _month_start(),
            features.previous_day_value("volatility_regime").alias("from_regime"),
            F.col("volatility_regime").alias("to_regime"),
        )
        .dropna()
        .groupBy("month_start", "from_regime", "to_regime")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions") / F.sum("transitions").over(from_regime_window),
        )
    )


def compute_return_quantiles(risk: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of daily returns per month and regime.

    Only quantile sketches are shuffled, not individual returns.
    """
    estimates = F.percentile_approx(
        "return_1d", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        risk.filter(F.isnotnull("volatility_regime"))
        .groupBy(_month_start(), "volatility_regime")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def backtest(
    risk: DataFrame, invested_regimes: Collection[str] = ("LOW", "NORMAL")
) -> DataFrame:
    """Compare the total return and maximum drawdown of a regime-based strategy with buy-and-hold, per asset.

    The strategy holds the asset only when the previous row's regime is in ``invested_regimes``. Using the previous row
    avoids look-ahead bias. Transaction costs are ignored.
    """
    window = features.asset_window()
    is_held = F.col("held")
    positions = risk.withColumn(
        "held",
        F.coalesce(
            F.lag("volatility_regime").over(window).isin(*invested_regimes),
            F.lit(False),
        ),
    )
    growth_factor = F.when(is_held, F.col("close") / F.col("previous_close")).otherwise(
        1.0
    )
    equity_curves = {
        "strategy": F.product(growth_factor).over(features.expanding_window()),
        "hold": F.col("close") / F.first("close").over(features.expanding_window()),
    }
    with_equity = positions.withColumns(
        {**equity_curves, "switched": is_held != F.lag(is_held).over(window)}
    )
    drawdowns = {
        f"{name}_drawdown": drawdown(
            F.col(name), F.max(name).over(features.expanding_window())
        )
        for name in equity_curves
    }
    metrics = [
        metric
        for name, drawdown_col in zip(equity_curves, drawdowns, strict=True)
        for metric in (
            (F.max_by(name, "date") - 1).alias(f"{name}_return"),
            F.min(drawdown_col).alias(drawdown_col),
        )
    ]
    counts = (
        F.count("*").alias("days"),
        F.count_if(is_held).alias("held_days"),
        F.count_if("switched").alias("switches"),
    )
    return with_equity.withColumns(drawdowns).groupBy("asset_id").agg(*counts, *metrics)
