"""Queries that build the curated layer and resample staged prices to calendar days and months."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas, scratch
from tidemark.analytics import intraday
from tidemark.functions.times import utc_now, within_dates
from tidemark.operators import calendar, curated, deliveries, staging
from tidemark.operators.frames import prepend_literals, union_all
from tidemark.plans import checks, curate, layers, publish, stage
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.session import run_concurrently
from tidemark.sources.lake import DIM_ASSET, FACT_MARKET_DAILY, MART_VOLATILITY


def _stage_before(data: MarketData, time: datetime) -> tuple[DataFrame, DataFrame]:
    return (
        staging.stage_prices(deliveries.before(data.raw_prices(), time), through="low"),
        staging.stage_sentiment(deliveries.before(data.raw_sentiment(), time)),
    )


def dim_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the asset dimension with the first and last date of each (id, symbol, name) combination."""
    data = MarketData(spark, folder)
    write_result = curate.build_dimension(
        data.new_lake(), data.prices(), utc_now(), per_label=True
    )
    return write_result.rows.select(schemas.DIM_ASSET.names)


def asset_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's symbol and name history as non-overlapping, effective-dated versions (SCD Type 2)."""
    return curated.label_history(MarketData(spark, folder).prices())


def fact_market_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the narrow fact table: staged prices with returns, intraday range and daily sentiment."""
    data = MarketData(spark, folder)
    write_result = curate.build_fact(
        data.new_lake(), data.prices(through="low"), data.sentiment(), utc_now()
    )
    return write_result.rows.select(schemas.DAILY_FACT.names)


def compute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stage both feeds and rebuild the wide fact table: returns, range, volatility, drawdown, regime and sentiment."""
    lake = MarketData(spark, folder).lake_over_inputs()
    stage.refresh_all(lake, utc_now())
    return curate.build_features(
        lake, lake.staged_prices(), lake.staged_sentiment()
    ).rows


def mart_volatility(
    spark: SparkSession, folder: str, now: datetime = defaults.CLOSING_CHECK
) -> DataFrame:
    """Stage both feeds, build and test the dimension and fact tables, and return the volatility mart."""
    lake = MarketData(spark, folder).built_lake(now)
    checks.run_data_tests(lake, now)
    return lake.read(MART_VOLATILITY)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and count the rows of every object in the three layers."""
    return layers.verify_row_counts(
        MarketData(spark, folder).built_lake(utc_now(), per_label=True)
    )


def mart_as_of(
    spark: SparkSession, folder: str, as_of: datetime = defaults.MID_QUARTER
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the volatility mart at ``as_of``, using only RAW lineage."""
    prices, sentiment = (
        deliveries.filter_as_of(raw, as_of)
        for raw in MarketData(spark, folder).raw_tables().values()
    )
    return curated.volatility_mart(
        staging.stage_prices(prices), staging.stage_sentiment(sentiment)
    )


def merge_dim_asset(
    spark: SparkSession, folder: str, last_merge: datetime = defaults.LAST_MERGE
) -> DataFrame:
    """Upsert the dimension in two batches split at ``last_merge``; ``action`` is each row's latest merge action."""
    data = MarketData(spark, folder)
    lake, raw = data.new_lake(), data.raw_prices()

    def build_source(batch_df: DataFrame) -> DataFrame:
        return scratch.materialize(
            curated.current_assets(curated.label_spans(staging.stage_prices(batch_df)))
        )

    for assets in run_concurrently(
        spark,
        lambda: build_source(deliveries.before(raw, last_merge)),
        lambda: build_source(deliveries.since(raw, last_merge)),
    ):
        curate.merge_dimension(lake, assets, utc_now())
    return (
        lake.table(DIM_ASSET)
        .read(bookkeeping=True)
        .select(*schemas.DIM_ASSET.names, "action")
    )


def merge_fact_daily(
    spark: SparkSession, folder: str, last_merge: datetime = defaults.LAST_MERGE
) -> DataFrame:
    """Upsert current rows into the fact table as of ``last_merge``; ``action`` is each row's merge action."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    _, prices = run_concurrently(
        spark,
        lambda: curate.build_fact(lake, *_stage_before(data, last_merge), last_merge),
        lambda: scratch.materialize(
            data.prices(through="low").select(
                *schemas.ASSET_DAY_KEY, *schemas.AMOUNT_COLUMNS
            )
        ),
    )
    curate.merge_fact(lake, prices, data.sentiment(), utc_now())
    return (
        lake.table(FACT_MARKET_DAILY)
        .read(bookkeeping=True)
        .select(*schemas.DAILY_FACT.names, "action")
    )


def incremental_features(
    spark: SparkSession, folder: str, last_build: datetime = defaults.LAST_FEATURE_BUILD
) -> DataFrame:
    """Incrementally refresh the wide fact table built at ``last_build``, and return only new or rewritten rows."""
    data = MarketData(spark, folder)
    lake = data.lake_over_inputs()
    curate.build_features(lake, *_stage_before(data, last_build))
    prices = data.prices(through="low")
    return curate.refresh_features(
        lake,
        lambda *bounds: prices.filter(within_dates(*bounds)),
        data.sentiment(),
        last_build,
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the feature history: each asset's point-in-time values every morning, alongside their later revisions."""
    return curate.build_feature_history(
        MarketData(spark, folder).lake_over_inputs()
    ).rows


def publish_tables(
    spark: SparkSession, folder: str, last_merge: datetime = defaults.LAST_MERGE
) -> DataFrame:
    """Publish the tables as of ``last_merge`` and again after merging later loads; return each run's control totals."""
    data = MarketData(spark, folder)
    location = scratch.new_folder(spark, "published")
    target = publish.Publication(location, database=f"published_{uuid.uuid4().hex}")
    loads = [
        partial(load_filter, time=last_merge)
        for load_filter in (deliveries.before, deliveries.since)
    ]
    totals = []
    for run, lake in enumerate(data.lake_after_each(*loads), 1):
        stage.catch_up(lake, utc_now())
        curate.refresh_incremental(lake, utc_now())
        publish.publish(lake, target)
        totals.append(
            scratch.materialize(
                prepend_literals(publish.control_totals(spark, target), run=run)
            )
        )
    return union_all(totals)


def liquidity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the daily liquidity mart from exchange trades and staged prices."""
    data = MarketData(spark, folder)
    prices = staging.stage_prices(
        intraday.filter_to_traded_days(data.raw_prices(), data.ticks()),
        through="market_cap",
    )
    return curate.build_liquidity(data.new_lake(), data.ticks(), prices).rows


def calendar_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample prices to a daily calendar, forward-filling close and sentiment across short gaps."""
    data = MarketData(spark, folder)
    return calendar.forward_fill_calendar(data.closes(), data.sentiment())


def calendar_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling volatility over calendar-day windows."""
    return calendar.calendar_volatility(MarketData(spark, folder).closes())


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily prices into monthly bars with month-over-month returns."""
    return calendar.monthly_bars(MarketData(spark, folder).prices(through="low"))
