from __future__ import annotations

import math
import random
from itertools import pairwise
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import closes, day, make_input_df, make_sentiment_row, price
from tidemark.analytics import risk
from tidemark.operators import calendar, curated, features, staging
from tidemark.queries.market_data import MarketData
from tidemark.sources import demo


def generate_random_prices(length, seed=1):
    rng = random.Random(seed)
    return [100 * math.exp(rng.gauss(0, 0.03)) for _ in range(length)]


def stdev_or_none(returns):
    non_null_returns = [value for value in returns if value is not None]
    return stdev(non_null_returns) if len(non_null_returns) > 1 else None


@pytest.mark.parametrize(
    "values",
    [
        generate_random_prices(70),
        [5.0] * 40,
        [1.1**power for power in range(45)],
        [1.0, 1e9, *generate_random_prices(3), *[2.0] * 40],
        [3.0],
        [3.0, 4.0],
    ],
    ids=[
        "random",
        "flat",
        "steady growth",
        "calm after a spike",
        "one row",
        "two rows",
    ],
)
def test_rolling_risk_matches_reference_implementation(spark, values):
    rows = [
        price(when=day(3 * index), close=close) for index, close in enumerate(values)
    ]
    returns = [
        None,
        *(math.log(close / prev_close) for prev_close, close in pairwise(values)),
    ]
    expected = [
        (
            day(3 * index),
            stdev_or_none(returns[: index + 1][-7:]),
            stdev_or_none(returns[: index + 1][-30:]),
            close / max(values[: index + 1][-30:]) - 1,
        )
        for index, close in enumerate(values)
    ]
    actual_df = features.with_risk(make_input_df(spark, "raw_prices", rows))
    assert_same_rows(
        actual_df.select("date", "volatility_7d", "volatility_30d", "max_drawdown_30d"),
        expected,
    )


def test_regime_is_null_only_for_first_two_rows_per_asset_and_drawdown_is_non_positive(
    spark, messy_folder
):
    risk_df = (
        MarketData(spark, messy_folder)
        .risk()
        .withColumn("row", F.row_number().over(features.asset_window()))
    )
    assert risk_df.filter(
        (F.isnull("volatility_regime") != (F.col("row") <= 2))
        | (risk_df.max_drawdown_30d > 0)
    ).isEmpty()


def test_asset_rename_does_not_duplicate_mart_rows_or_change_values(spark):
    renamed_rows = closes("abc", generate_random_prices(5)) + closes(
        "abc", generate_random_prices(5, seed=2), first=5, symbol="NEW", name=None
    )
    prices_df = staging.stage_prices(make_input_df(spark, "raw_prices", renamed_rows))
    sentiment_df = staging.stage_sentiment(
        make_input_df(spark, "raw_sentiment", [make_sentiment_row()])
    )
    dimension_df = curated.label_spans(prices_df)
    mart_df = curated.mart_view(
        curated.daily_fact(prices_df, sentiment_df), dimension_df
    )
    assert dimension_df.count() == 2
    assert mart_df.select("symbol", "name").collect() == [("NEW", None)] * 10
    assert_same_rows(mart_df, curated.volatility_mart(prices_df, sentiment_df))


def test_calendar_and_row_based_volatility_match_without_gaps(spark):
    prices_df = make_input_df(
        spark, "raw_prices", closes("abc", generate_random_prices(50))
    )
    columns = ("date", "volatility_7d", "volatility_30d")
    assert_same_rows(
        calendar.calendar_volatility(prices_df).select(*columns),
        features.with_risk(prices_df).select(*columns),
    )


@pytest.mark.parametrize(("decay", "length"), [(risk.EWMA_DECAY, 16_000), (0.01, 450)])
def test_ewma_matches_recurrence_when_naive_weights_would_overflow(
    spark, decay, length
):
    values = generate_random_prices(length)
    variance = None
    expected = [(day(0), None)]
    for offset, (prev_close, close) in enumerate(pairwise(values), start=1):
        squared_return = math.log(close / prev_close) ** 2
        variance = (
            squared_return
            if variance is None
            else decay * variance + (1 - decay) * squared_return
        )
        expected.append((day(offset), math.sqrt(variance)))
    returns_df = features.with_returns(
        make_input_df(spark, "raw_prices", closes("abc", values))
    )
    assert_same_rows(
        risk.with_ewma_volatility(returns_df, decay).select("date", "ewma_volatility"),
        expected,
    )


def test_value_at_risk_backtest_rejects_model_for_asset_with_periodic_crashes(spark):
    crashing_closes = [
        close * 0.5 ** (index // 35)
        for index, close in enumerate(generate_random_prices(700))
    ]
    prices_df = make_input_df(
        spark,
        "raw_prices",
        closes("crashing", crashing_closes)
        + closes("ordinary", generate_random_prices(700)),
    )
    backtest_df = risk.backtest_value_at_risk(features.with_risk(prices_df)).select(
        "asset_id", "days", "rejected"
    )
    assert_same_rows(backtest_df, [("crashing", 669, True), ("ordinary", 669, False)])


def test_demo_data_is_deterministic_and_has_expected_volatility(spark):
    mart_df = curated.volatility_mart(
        demo.generate_demo_prices(spark), demo.generate_demo_sentiment(spark)
    )
    row_count, avg_volatility, min_fear_greed = mart_df.agg(
        F.count("fear_greed"), F.avg("volatility_30d"), F.min("fear_greed")
    ).first()
    assert (row_count, avg_volatility, min_fear_greed) == (
        3 * 365,
        pytest.approx(0.03, abs=0.003),
        15,
    )
    assert_same_rows(demo.generate_demo_prices(spark), demo.generate_demo_prices(spark))
    assert (
        demo.generate_demo_prices(spark)
        .intersect(demo.generate_demo_prices(spark, seed=1))
        .isEmpty()
    )
