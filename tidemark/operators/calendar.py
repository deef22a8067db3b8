"""Calendar-based transformations of staged prices: forward fill, date-range windows and monthly bars."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import market
from tidemark.operators.features import asset_window, join_daily_values

TRADING_DAYS_PER_YEAR = 365


def forward_fill_calendar(
    prices: DataFrame, sentiment: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Forward-fill the close and sentiment for up to ``max_age_days``, and add the age of each value in days.

    No rows are added after an asset's last date, and values are never backfilled from a later date.
    """
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(asset_window()), "date") - 1, F.lit(0)
    )
    filled_prices = (
        prices.withColumn("bridged", F.least(gap_days, F.lit(max_age_days)))
        .withColumn("close_age_days", F.explode(F.sequence(F.lit(0), "bridged")))
        .withColumn("date", F.date_add("date", "close_age_days"))
    )
    filled_sentiment = (
        sentiment.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_age_days)))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.min_by("fear_greed_value", "age").alias("fear_greed"),
            F.min("age").alias("sentiment_age_days"),
        )
    )
    return join_daily_values(filled_prices, filled_sentiment).select(
        "asset_id",
        "date",
        "close",
        "close_age_days",
        "fear_greed",
        "sentiment_age_days",
    )


def calendar_volatility(prices: DataFrame) -> DataFrame:
    """Compute the volatility of one-day returns over the last 7 and 30 calendar days.

    Gaps do not extend the windows, and no return is computed across a gap.
    """
    day_window = asset_window("day")
    previous_close = F.when(
        F.lag("day").over(day_window) == F.col("day") - 1,
        F.lag("close").over(day_window),
    )
    window_7d = day_window.rangeBetween(-6, 0)
    window_30d = day_window.rangeBetween(-29, 0)
    return (
        prices.withColumn("day", F.unix_date("date"))
        .withColumn("close_before", previous_close)
        .withColumn(
            "daily_return", market.log_return(F.col("close"), F.col("close_before"))
        )
        .select(
            "asset_id",
            "date",
            F.count("daily_return").over(window_30d).cast("int").alias("returns_30d"),
            F.stddev_samp("daily_return").over(window_7d).alias("volatility_7d"),
            F.stddev_samp("daily_return").over(window_30d).alias("volatility_30d"),
        )
        .withColumn(
            "annualized_30d", F.col("volatility_30d") * math.sqrt(TRADING_DAYS_PER_YEAR)
        )
    )


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Build monthly OHLCV bars per asset. The month-over-month return is null if the previous month has no rows."""
    month_window = asset_window("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(month_window), 1) == F.col(
        "month_start"
    )
    return (
        # Repartition by asset so that the aggregation and the window share one shuffle.
        prices.repartition("asset_id")
        .groupBy("asset_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .withColumn(
            "close_before", F.when(is_consecutive, F.lag("close").over(month_window))
        )
        .withColumn(
            "month_return", market.simple_return(F.col("close"), F.col("close_before"))
        )
        .drop("close_before")
    )
