"""Quality gates, data tests and detail reports for diagnosing their results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import deliveries, staging
from tidemark.operators.frames import small_frame
from tidemark.plans import checks
from tidemark.quality import drift, gates, model_tests, prices, profiles, replay, rules
from tidemark.quality.replay import CheckSchedule
from tidemark.quality.verdict import evaluate_suite, require_passed
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.schemas import build_schema


def data_tests(
    spark: SparkSession,
    folder: str,
    now: datetime = defaults.CLOSING_CHECK,
    enforce: bool = False,
) -> DataFrame:
    """Build the models, run all data tests and return their failure counts. Raise on failure if ``enforce`` is set."""
    result = checks.run_data_tests(
        MarketData(spark, folder).built_lake(now, per_label=True), now
    )
    if enforce:
        require_passed(result)
    return small_frame(
        spark,
        result.findings,
        build_schema(test_name="string", failures="bigint", passed="boolean"),
    )


def quality_gates(
    spark: SparkSession,
    folder: str,
    now: datetime = defaults.CLOSING_CHECK,
    enforce: bool = False,
) -> DataFrame:
    """Check nulls, duplicates, freshness, sentiment coverage and load volume. Raise on failure if ``enforce`` is set."""
    data = MarketData(spark, folder)
    reports = gates.daily_gates(
        data.raw_prices(), data.raw_sentiment(), data.closes(), now
    )
    result = evaluate_suite("quality gates", reports)
    if enforce:
        require_passed(result)
    return small_frame(
        spark,
        result.findings,
        build_schema(check_name="string", observed="double", passed="boolean"),
    )


def dq_null_gate(
    spark: SparkSession, folder: str, times: CheckSchedule = defaults.REPLAY_SCHEDULE
) -> DataFrame:
    """Replay the RAW null gates for every day."""
    return replay.replay_null_checks(MarketData(spark, folder).raw_tables(), times)


def dq_freshness(
    spark: SparkSession, folder: str, times: CheckSchedule = defaults.REPLAY_SCHEDULE
) -> DataFrame:
    """Replay the freshness check of both RAW tables for every day."""
    return replay.replay_freshness_checks(MarketData(spark, folder).raw_tables(), times)


def dq_volume_anomaly(
    spark: SparkSession, folder: str, times: CheckSchedule = defaults.REPLAY_SCHEDULE
) -> DataFrame:
    """Replay the load volume check for every day."""
    return replay.replay_load_volume_checks(
        MarketData(spark, folder).raw_prices(), times
    )


def dq_sentiment_coverage(
    spark: SparkSession, folder: str, times: CheckSchedule = defaults.REPLAY_SCHEDULE
) -> DataFrame:
    """Replay the sentiment completeness check for every day."""
    return replay.sentiment_coverage(MarketData(spark, folder).raw_sentiment(), times)


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every column of both RAW tables and validate the critical columns."""
    return profiles.count_nulls(MarketData(spark, folder).raw_tables())


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the RAW tables."""
    return profiles.duplicate_keys(MarketData(spark, folder).raw_tables())


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct asset and asset-day counts for each ingestion date and its trailing week."""
    return profiles.estimate_distinct_keys(MarketData(spark, folder).raw_prices())


def approx_heavy_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter assets in RAW, with approximate row counts."""
    return profiles.find_heavy_hitter_assets(MarketData(spark, folder).raw_prices())


def dq_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing fields, type changes and new fields in landed API responses."""
    data = MarketData(spark, folder)
    return drift.schema_drift(
        data.read_for_parsing("price_payloads"), data.read("sentiment_payloads")
    )


def dq_prices_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Find manually staged price rows with a negative amount or a non-positive close."""
    raw = MarketData(spark, folder).raw_prices()
    return rules.find_invalid_amounts(
        staging.stage_prices_as_delivered(raw, through="low")
    )


def dq_sentiment_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Find manually staged sentiment rows with a null date or value, an out-of-range value or an unknown label."""
    return rules.find_sentiment_violations(
        staging.stage_sentiment_as_delivered(MarketData(spark, folder).raw_sentiment())
    )


def dq_no_future_dates(
    spark: SparkSession, folder: str, today: date = defaults.QUARTER.last
) -> DataFrame:
    """Find fact and sentiment rows dated after ``today``. Uses staged prices, which have the fact table's keys."""
    data = MarketData(spark, folder)
    return rules.find_future_rows(
        dict(
            zip(
                model_tests.DATED_MODELS, (data.closes(), data.sentiment()), strict=True
            )
        ),
        today,
    )


def dq_relationships(
    spark: SparkSession, folder: str, built_at: datetime = defaults.QUARTER_START
) -> DataFrame:
    """Find fact table assets that are missing from a dimension last built at ``built_at``."""
    data = MarketData(spark, folder)
    dim_source = staging.filter_valid_prices(
        deliveries.filter_as_of(data.raw_prices(), built_at - datetime.resolution)
    )
    date_range_aggs = [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    return rules.find_orphan_keys(
        data.closes(), dim_source, "asset_id", *date_range_aggs
    )


def dq_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each asset's price history, as date ranges to backfill."""
    return prices.find_date_gaps(MarketData(spark, folder).closes())


def dq_tracked_assets(
    spark: SparkSession, folder: str, today: date = defaults.QUARTER.last
) -> DataFrame:
    """Compare the daily tracking list with the staged prices."""
    data = MarketData(spark, folder)
    return prices.get_tracking_status(data.closes(), data.read("tracked_assets"), today)


def dq_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find return outliers relative to each asset's usual range, such as those caused by unit errors."""
    return prices.find_return_outliers(MarketData(spark, folder).closes())


def dq_frozen_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of unchanged closing prices per asset, which suggest a stale feed."""
    return prices.find_constant_price_runs(MarketData(spark, folder).closes())


def dq_candle_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged rows whose high is below their low, or whose open or close is outside the low-high range."""
    return rules.find_ohlc_violations(MarketData(spark, folder).prices(through="low"))


def dq_trade_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the trade feed per venue and day: duplicates, invalid trades and latency."""
    return profiles.profile_trade_feed(MarketData(spark, folder).ticks())
