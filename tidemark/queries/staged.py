"""Queries that build, maintain and audit the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.market import finite_or_null
from tidemark.functions.times import utc_now
from tidemark.operators import deliveries, sieve, staging
from tidemark.plans import curate, recovery, stage
from tidemark.quality import lineage
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.sources.lake import ASSET_FEATURES, STG_PRICES


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh staged prices: normalise RAW, drop invalid rows, and keep the latest record per asset and day."""
    lake = MarketData(spark, folder).lake_over_inputs()
    return staging.price_view(stage.refresh_prices(lake, utc_now()).rows)


def stage_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh staged sentiment, keeping the latest valid index value per day."""
    lake = MarketData(spark, folder).lake_over_inputs()
    return staging.sentiment_view(stage.refresh_sentiment(lake, utc_now()).rows)


def stage_prices_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest records without cleaning (the manual path) and return a view excluding non-positive closes."""
    return staging.price_view(
        staging.stage_prices_as_delivered(MarketData(spark, folder).raw_prices())
    )


def reconcile_staging_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between the cleaned and manual staging paths for the same RAW data."""
    data = MarketData(spark, folder)
    manual_df = staging.nullify_invalid_closes(
        staging.stage_prices_as_delivered(data.raw_prices(), through="close")
    )
    return lineage.staging_differences(data.closes(), manual_df)


def incremental_stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge monthly loads into staged prices incrementally and return each row with its first and last applied load."""
    lake = MarketData(spark, folder).lake_over_inputs()
    stage.merge_pending_loads(lake, utc_now())
    staged_df = lake.table(STG_PRICES).read(bookkeeping=True)
    return staged_df.select(
        *schemas.STAGED_PRICES.names,
        deliveries.load_name("_first_ingested_at").alias("first_load"),
        deliveries.load_name("_ingested_at").alias("last_load"),
    )


def batch_rollback(
    spark: SparkSession, folder: str, batch_id: str = defaults.FAULTY_BATCH
) -> DataFrame:
    """Roll back a faulty batch from staged prices and return the days that were restored or removed."""
    lake = MarketData(spark, folder).lake_over_inputs()
    stage.refresh_prices(lake, utc_now())
    return stage.roll_back_batch(lake, batch_id, utc_now())


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile RAW price row counts per ingestion date and quarantine rejected rows."""
    return stage.audit_raw_prices(MarketData(spark, folder).lake_over_inputs())


def batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the rows loaded by each batch and how many remain in the staged table."""
    return lineage.summarize_batches(MarketData(spark, folder).raw_prices())


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asset-days whose close was revised between deliveries, with the size of the revision."""
    return lineage.find_revisions(MarketData(spark, folder).raw_prices())


def suspect_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches that shifted nearly all their redelivered closes, which suggests a currency or unit error."""
    return lineage.batch_shifts(MarketData(spark, folder).raw_prices())


def faulty_batch_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and roll back faulty batches, repair every layer, and flag the affected days in the wide fact table."""
    lake = MarketData(spark, folder).lake_over_inputs()
    now = utc_now()
    stage.refresh_all(lake, now)
    lake.table(ASSET_FEATURES).create()
    curate.refresh_incremental(lake, now)
    repairs = recovery.roll_back_faulty_batches(lake, now).select(
        *schemas.ASSET_DAY_KEY, "withdrawn_batch_id", "shift"
    )
    return sieve.left_join(lake.read(ASSET_FEATURES), repairs)


def screen_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stage valid trades, quarantine the rest, and return each trade's status and reference price."""
    data = MarketData(spark, folder)
    screened_df = stage.refresh_trades(data.new_lake(), data.ticks())
    price = finite_or_null(F.col("price")).alias("price")
    return screened_df.select(
        "trade_id", "asset_id", "traded_at", price, "reference_price", "status"
    )
