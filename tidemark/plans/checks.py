"""Run quality gates and data tests on a lake and persist the results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.functions.times import as_utc
from tidemark.operators import curated, staging
from tidemark.operators.frames import small_frame
from tidemark.quality import gates, model_tests
from tidemark.quality.verdict import Verdict, evaluate_suite
from tidemark.schemas import build_schema
from tidemark.sources.lake import (
    DIM_ASSET,
    FACT_MARKET_DAILY,
    MART_VOLATILITY,
    OPS,
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
    STG_SENTIMENT,
    Lake,
)
from tidemark.sources.tables import HighWaterMarks, TableSpec

CHECK_RESULTS = TableSpec(
    OPS,
    "check_results",
    build_schema(
        checked_at="timestamp_ntz",
        suite="string",
        check_name="string",
        observed="double",
        passed="boolean",
    ),
    append_only=True,
)


def run_load_gate(lake: Lake, spec: TableSpec, now: datetime) -> Verdict:
    """Run the post-load null gate on a RAW table. Only the latest partitions are read."""
    table = lake.table(spec)
    recent_df = (
        table.between(as_utc(now - gates.LOAD_NULL_WINDOW).date())
        if spec.partitioning
        else table.read()
    )
    return evaluate_suite(
        f"{spec.name} load gate",
        [gates.null_gate(recent_df, spec.name, now, gates.LOAD_NULL_WINDOW)],
    )


def run_null_gate(spec: TableSpec, df: DataFrame) -> Verdict:
    """Run the null gate on the given RAW rows, regardless of ingestion time."""
    return evaluate_suite(
        f"{spec.name} load gate", [gates.count_critical_nulls(df, spec.name)]
    )


def run_quality_gates(lake: Lake, now: datetime, *, strict: bool = False) -> Verdict:
    """Run the daily quality gates on RAW and STAGED."""
    recent_df = lake.table(RAW_PRICES).between(as_utc(now - gates.VOLUME_WINDOW).date())
    if recent_df.isEmpty():
        # The freshness gate still needs the latest load, regardless of its age.
        recent_df = lake.read(RAW_PRICES)
    reports = gates.daily_gates(
        recent_df, lake.read(RAW_SENTIMENT), lake.read(STG_PRICES), now, strict=strict
    )
    return evaluate_suite("quality gates", reports)


def read_models(lake: Lake) -> model_tests.Models:
    """Return a consistent snapshot of the staged and curated tables and their views, keyed by name."""
    prices_df, sentiment_df, dimension_df, fact_df = map(
        lake.read, (STG_PRICES, STG_SENTIMENT, DIM_ASSET, FACT_MARKET_DAILY)
    )
    return {
        STG_PRICES.name: prices_df,
        STG_SENTIMENT.name: sentiment_df,
        "stg_market_prices": staging.price_view(prices_df),
        "stg_market_sentiment": staging.sentiment_view(sentiment_df),
        DIM_ASSET.name: dimension_df,
        FACT_MARKET_DAILY.name: fact_df,
        MART_VOLATILITY.name: curated.mart_view(fact_df, dimension_df),
    }


def run_data_tests(lake: Lake, now: datetime) -> Verdict:
    """Run the standard test suite on the stored models."""
    suite = model_tests.standard_suite(as_utc(now).date())
    return model_tests.run_tests(read_models(lake), suite)


def record_results(
    lake: Lake,
    results: Iterable[Verdict],
    now: datetime,
    high_water_marks: HighWaterMarks | None = None,
) -> None:
    """Append the findings to ``CHECK_RESULTS``."""
    rows = [
        (as_utc(now), result.suite, *finding)
        for result in results
        for finding in result.findings
    ]
    lake.table(CHECK_RESULTS).append(
        small_frame(lake.spark, rows, CHECK_RESULTS.schema).coalesce(1),
        high_water_marks,
    )
