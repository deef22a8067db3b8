"""Summaries for spot-checking data after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.market import REGIMES
from tidemark.operators.ranking import top

_SAMPLE_COLUMNS = ("date", "close", "return_1d", "volatility_30d", "volatility_regime")


def regime_counts(df: DataFrame) -> DataFrame:
    """Count asset-days per regime, including the null regime, most frequent first."""
    counts = df.groupBy("volatility_regime").agg(F.count("*").alias("row_count"))
    ranked_df = top(
        counts,
        len(REGIMES) + 1,
        F.desc("row_count"),
        F.asc_nulls_last("volatility_regime"),
    )
    return ranked_df.select(*counts.columns, "position")


def rows_per_symbol(prices: DataFrame) -> DataFrame:
    """Count the staged price rows per symbol."""
    return prices.groupBy("symbol").agg(F.count("*").alias("row_count"))


def get_latest_mart_rows(mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recent mart rows with a non-null regime."""
    classified_df = mart.filter(F.isnotnull("volatility_regime")).select(
        "asset_id", "symbol", *_SAMPLE_COLUMNS
    )
    return top(classified_df, count, F.desc("date"), "asset_id")


def get_latest_fact_rows(wide_fact: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recent rows of the wide fact table."""
    return top(
        wide_fact.select("asset_id", *_SAMPLE_COLUMNS),
        count,
        F.desc("date"),
        "asset_id",
    )
