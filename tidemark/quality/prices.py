"""Completeness and plausibility checks for staged prices: missing assets, date gaps, constant prices and outliers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import asset_key
from tidemark.operators import features, ingest


def get_tracking_status(
    prices: DataFrame, tracked_assets: DataFrame, today: date, max_age_days: int = 2
) -> DataFrame:
    """Label each asset that is tracked daily or has prices up to ``today`` as OK, STALE, NEVER_SEEN or UNTRACKED."""
    tracked_df = tracked_assets.filter(F.col("job_name") == ingest.DAILY.name).select(
        asset_key(F.col("asset_id")).alias("asset_id"), F.lit(True).alias("tracked")
    )
    status = (
        F.when(F.count("date") == 0, "NEVER_SEEN")
        .when(F.count("tracked") == 0, "UNTRACKED")
        .when(F.max("date") < today - timedelta(days=max_age_days), "STALE")
        .otherwise("OK")
    )
    return (
        prices.filter(F.col("date") <= today)
        .select("asset_id", "date")
        .unionByName(tracked_df, allowMissingColumns=True)
        .groupBy("asset_id")
        .agg(
            status.alias("status"),
            F.max("date").alias("last_date"),
            F.count("date").alias("staged_days"),
        )
    )


def find_date_gaps(prices: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each asset's first and last row."""
    with_next_date = prices.withColumn(
        "next_date", F.lead("date").over(features.asset_window())
    )
    return with_next_date.select(
        "asset_id",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def find_constant_price_runs(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of identical closes. Unless the asset is pegged, these indicate a stale feed, not low volatility."""
    return (
        features.with_run_number(prices, "close")
        .groupBy("asset_id", "run", "close")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("row_count"),
        )
        .filter(F.col("row_count") >= min_rows)
        .drop("run")
    )


def find_return_outliers(
    prices: DataFrame, min_score: float = 10.0, min_returns: int = 20
) -> DataFrame:
    """Find returns more than ``min_score`` median absolute deviations (MAD) from their asset's median.

    Medians are robust to the outliers being detected. Exact medians are affordable here because a staged asset has
    at most one row per day, and they reuse the shuffle and sort of the return calculation.
    """
    window = features.full_history_window()
    return (
        features.with_returns(prices)
        .withColumns(
            {
                "returns": F.count("log_return_1d").over(window),
                "distance": F.abs(
                    F.col("log_return_1d")
                    - F.percentile("log_return_1d", 0.5).over(window)
                ),
            }
        )
        .withColumn(
            "score",
            F.try_divide("distance", F.percentile("distance", 0.5).over(window)),
        )
        .filter((F.col("returns") >= min_returns) & (F.col("score") > min_score))
        .select("asset_id", "date", "close", "log_return_1d", "score")
    )
