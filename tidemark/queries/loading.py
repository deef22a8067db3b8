"""RAW ingestion jobs and the end-to-end pipelines that populate the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.functions.times import utc_now
from tidemark.operators import deliveries
from tidemark.operators.frames import prepend_literals, union_all
from tidemark.plans import checks, csv_run, daily, layers, loads, manual
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.session import run_concurrently
from tidemark.sources import csv_files, payloads
from tidemark.sources.lake import (
    ASSET_FEATURES,
    MART_VOLATILITY,
    RAW_PRICES,
    RAW_SENTIMENT,
)


def init_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the layers, import the RAW history, rerun the idempotent setup, and list the lake's objects."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    layers.set_up(lake)
    layers.import_history(lake, data)
    layers.set_up(lake)
    return layers.list_objects(lake)


def parse_price_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid price response into one row per data point, zipping its three parallel arrays by position."""
    responses = MarketData(spark, folder).read_for_parsing("price_payloads")
    points = payloads.explode_price_points(payloads.parse_price_responses(responses))
    return points.select(
        "fetch_id",
        "point_no",
        "asset_id",
        "point_at",
        "date",
        "close",
        "volume",
        "market_cap",
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine price responses that cannot be loaded, and return the failure reason and whether a retry succeeded."""
    data = MarketData(spark, folder)
    quarantined = loads.quarantine_price_responses(
        data.new_lake(), data.read_for_parsing("price_payloads")
    )
    return quarantined.select("fetch_id", "batch_id", "asset_id", "reason", "recovered")


def ingest_prices(
    spark: SparkSession, folder: str, now: datetime = defaults.NEXT_RUN
) -> DataFrame:
    """Run the daily price load and its null gate, and return the rows appended to RAW."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    load_result = loads.load_prices(lake, data)
    checks.run_load_gate(lake, RAW_PRICES, now)
    return load_result.appended.rows.select(schemas.RAW_PRICES.names)


def ingest_sentiment(
    spark: SparkSession, folder: str, now: datetime = defaults.NEXT_RUN
) -> DataFrame:
    """Load the sentiment responses from all jobs, run the null gate, and return the rows appended to RAW."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    load_result = loads.load_sentiment(lake, data)
    checks.run_load_gate(lake, RAW_SENTIMENT, now)
    return load_result.appended.rows.select(schemas.RAW_SENTIMENT.names)


def backfill_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load a year of history for the manually tracked assets, and return the rows appended to RAW."""
    data = MarketData(spark, folder)
    return loads.backfill_prices(data.new_lake(), data).appended.rows.select(
        schemas.RAW_PRICES.names
    )


def read_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV export lines into typed RAW rows. Malformed lines are flagged and quarantined."""
    data = MarketData(spark, folder)
    lines = csv_files.parse_price_lines(data.read_for_parsing("price_csv_lines"))
    return loads.quarantine_csv_lines(data.new_lake(), lines).select(
        "line_id", "status", *schemas.RAW_PRICES.names
    )


def ticks_to_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate exchange trades into daily OHLC bars, append them to RAW and return them."""
    data = MarketData(spark, folder)
    return loads.load_trade_bars(data.new_lake(), data.ticks())


def daily_run(
    spark: SparkSession,
    folder: str,
    now: datetime = defaults.NEXT_RUN,
    enforce: bool = False,
) -> DataFrame:
    """Run the full daily pipeline on top of the RAW history, and return the volatility mart."""
    data = MarketData(spark, folder)
    lake = data.loaded_lake()
    daily.daily_run(lake, data, now, enforce=enforce)
    return lake.read(MART_VOLATILITY)


def manual_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the one-off manual load on top of the RAW history, and return the wide fact table."""
    data = MarketData(spark, folder)
    lake = data.loaded_lake()
    manual.run_manual_load(lake, data, utc_now())
    return lake.read(ASSET_FEATURES)


def csv_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archived price lines and RAW sentiment to CSV, run the CSV pipeline, and return its fact table."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    export_dir = lake.new_folder("_exports", "csv_run")
    prices_csv = f"{export_dir}/raw_prices"
    sentiment_csv = f"{export_dir}/raw_sentiment"
    run_concurrently(
        spark,
        lambda: csv_files.write_lines(
            data.read_for_parsing("price_csv_lines"), prices_csv
        ),
        lambda: csv_files.write_csv(data.raw_sentiment(), sentiment_csv),
    )
    return csv_run.run_csv_pipeline(
        lake, prices_csv, sentiment_csv, export_dir, utc_now()
    ).fact


def export_raw_csv(
    spark: SparkSession, folder: str, first_export: datetime = defaults.LAST_MERGE
) -> DataFrame:
    """Export RAW as of ``first_export``, re-export it in full to the same path, and read the files back."""
    data = MarketData(spark, folder)
    lake = data.new_lake()
    export_dir = lake.new_folder("_exports", "raw")
    for load_filter in (deliveries.before, deliveries.since):
        data.load_into(lake, lambda raw: load_filter(raw, first_export))
        csv_run.export_raw(lake, export_dir)
    exported = union_all(
        prepend_literals(
            csv_files.read_csv(spark, f"{export_dir}/{spec.name}", spec.schema),
            table_name=spec.name,
        )
        for spec in (RAW_PRICES, RAW_SENTIMENT)
    )
    return exported.select(
        sorted(exported.columns, key=lambda name: name.startswith("_"))
    )
