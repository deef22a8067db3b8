"""Synthetic price and sentiment data for populating the dashboard before a feed is connected."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features
from tidemark.operators.frames import date_spine

FIRST_DAY = date(2023, 6, 1)
STARTING_PRICES = {"aurum": 40_000.0, "borealis": 2_200.0, "cinder": 80.0}

_DAILY_DRIFT, _DAILY_VOLATILITY = 0.001, 0.03
_HASH_BUCKETS = 2**53


def _deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in (0, 1], so that retried tasks produce the same value."""
    return (F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS)) + 1) / _HASH_BUCKETS


def _build_calendar(spark: SparkSession, days: int) -> DataFrame:
    return date_spine(spark, FIRST_DAY, FIRST_DAY + timedelta(days=days - 1))


def generate_demo_prices(
    spark: SparkSession,
    starting_prices: Mapping[str, float] = STARTING_PRICES,
    days: int = 365,
    seed: int = 42,
) -> DataFrame:
    """Generate daily closes, with symbol and name, as a random walk from each asset's starting price."""
    price_map = F.create_map(
        *[F.lit(item) for entry in starting_prices.items() for item in entry]
    )
    u1, u2 = (
        _deterministic_uniform("asset_id", "date", F.lit(seed), F.lit(i))
        for i in range(2)
    )
    daily_return = _DAILY_DRIFT + _DAILY_VOLATILITY * F.sqrt(-2 * F.log(u1)) * F.cos(
        2 * F.pi() * u2
    )
    return (
        _build_calendar(spark, days)
        .select("date", F.explode(price_map).alias("asset_id", "start"))
        .select(
            "asset_id",
            F.upper(F.substring("asset_id", 1, 3)).alias("symbol"),
            F.initcap("asset_id").alias("name"),
            "date",
            (
                F.col("start")
                * F.exp(F.sum(F.log1p(daily_return)).over(features.expanding_window()))
            ).alias("close"),
        )
    )


def generate_demo_sentiment(
    spark: SparkSession, days: int = 365, seed: int = 42
) -> DataFrame:
    """Generate a sentiment index value between 15 and 85 for each day covered by ``generate_demo_prices``."""
    return _build_calendar(spark, days).withColumn(
        "fear_greed_value",
        (15 + 70 * _deterministic_uniform("date", F.lit(seed))).cast("int"),
    )
