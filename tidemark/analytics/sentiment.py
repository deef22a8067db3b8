"""Analytics on the relationship between the sentiment index and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import correlation
from tidemark.operators import features

UNCLASSIFIED = "NONE"


def compute_return_correlations(
    prices: DataFrame, sentiment: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Correlate the sentiment index with each asset's same-day and next-day returns."""
    returns = features.with_sentiment(
        features.with_returns(prices), sentiment
    ).withColumns(
        {
            "same_day": F.col("return_1d"),
            "next_day": features.next_day_value("return_1d"),
        }
    )
    aggregations = []
    for horizon in ("same_day", "next_day"):
        aggregations.append(
            F.regr_count(horizon, "fear_greed").alias(f"{horizon}_pairs")
        )
        aggregations.append(
            correlation(F.col("fear_greed"), F.col(horizon), min_pairs).alias(
                f"{horizon}_corr"
            )
        )
    return returns.groupBy("asset_id").agg(*aggregations)


def aggregate_returns_by_class(risk: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Aggregate daily returns by sentiment class and volatility regime. Rolled-up columns are null in subtotal rows."""
    with_regime = risk.filter(F.isnotnull("volatility_regime"))
    return (
        features.join_daily_values(
            with_regime, sentiment.select("date", "classification")
        )
        .fillna({"classification": UNCLASSIFIED})
        .cube("classification", "volatility_regime")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("log_return_1d").alias("mean_log_return"),
            F.stddev_samp("log_return_1d").alias("stddev_log_return"),
            F.avg((F.col("return_1d") > 0).cast("int")).alias("up_share"),
        )
    )
