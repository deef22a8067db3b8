"""CSV pipeline that reads RAW data from CSV exports and writes the results as CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import curated, staging
from tidemark.plans import loads, stage
from tidemark.plans.reports import log_rows
from tidemark.serving import summaries
from tidemark.session import run_concurrently
from tidemark.sources import csv_files
from tidemark.sources.lake import (
    ASSET_FEATURES,
    OPS,
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
    STG_SENTIMENT,
    Lake,
)
from tidemark.sources.tables import TableSpec

log = logging.getLogger(__name__)

# Export the ingestion metadata with the staged rows so later merges can still identify the newer record.
_STAGED_EXPORT_SCHEMA = schemas.build_schema(
    schemas.STAGED_PRICES, STG_PRICES.bookkeeping
)


@dataclass(frozen=True)
class CsvRunResult:
    """The wide fact table loaded from the CSV output, and the summary reports for the run."""

    fact: DataFrame
    row_counts: dict[str, int]
    regime_counts: list[Row]
    latest_rows: list[Row]


def export_raw(lake: Lake, output_dir: str) -> dict[str, int]:
    """Export both RAW tables to ``<output_dir>/<name>``, overwriting earlier exports, and return their row counts."""

    def export_table(spec: TableSpec) -> tuple[str, int]:
        return spec.name, csv_files.replace_csv(
            csv_files.format_for_export(lake.read(spec)), f"{output_dir}/{spec.name}"
        )

    row_counts = dict(
        run_concurrently(
            lake.spark,
            lambda: export_table(RAW_PRICES),
            lambda: export_table(RAW_SENTIMENT),
        )
    )
    log.info("rows exported: %s", row_counts)
    return row_counts


def run_csv_pipeline_from_raw(
    lake: Lake, output_dir: str, now: datetime
) -> CsvRunResult:
    """Export the lake's RAW tables to ``output_dir`` and run the CSV pipeline on that export."""
    export_raw(lake, output_dir)
    return run_csv_pipeline(
        lake,
        f"{output_dir}/{RAW_PRICES.name}",
        f"{output_dir}/{RAW_SENTIMENT.name}",
        output_dir,
        now,
    )


def run_csv_pipeline(
    lake: Lake, prices_csv: str, sentiment_csv: str, output_dir: str, now: datetime
) -> CsvRunResult:
    """Stage two CSV exports, compute features, write the results as CSV under ``output_dir`` and load them into tables.

    Overwrites the output of any previous run, complete or not. Per-symbol row counts go to ``rows_per_symbol``.
    """
    spark = lake.spark
    parsed_lines = loads.quarantine_csv_lines(
        lake, csv_files.read_price_export(spark, prices_csv)
    )
    raw_prices = stage.exclude_rolled_back_batches(
        lake, parsed_lines.filter(F.col("status") == csv_files.OK)
    )
    raw_sentiment = csv_files.read_csv(spark, sentiment_csv, schemas.RAW_SENTIMENT)
    prices_path = f"{output_dir}/{STG_PRICES.name}"
    fact_path = f"{output_dir}/{ASSET_FEATURES.name}"

    _, sentiment_result, raw_price_count, raw_sentiment_count = run_concurrently(
        spark,
        lambda: csv_files.replace_csv(
            staging.stage_prices(raw_prices).select(_STAGED_EXPORT_SCHEMA.names),
            prices_path,
        ),
        lambda: stage.overwrite_staged(
            lake, STG_SENTIMENT, staging.stage_sentiment(raw_sentiment), now
        ),
        raw_prices.count,
        raw_sentiment.count,
    )
    exported_prices = csv_files.read_csv(spark, prices_path, _STAGED_EXPORT_SCHEMA)
    _, prices_result = run_concurrently(
        spark,
        lambda: csv_files.replace_csv(
            curated.wide_fact(exported_prices, sentiment_result.rows), fact_path
        ),
        lambda: stage.overwrite_staged(lake, STG_PRICES, exported_prices, now),
    )
    fact_result, _ = run_concurrently(
        spark,
        lambda: lake.table(ASSET_FEATURES).replace(
            csv_files.read_csv(spark, fact_path, schemas.WIDE_FACT)
        ),
        lambda: lake.publish(
            OPS, "rows_per_symbol", summaries.rows_per_symbol(prices_result.rows)
        ),
    )

    row_counts = {
        "raw_prices": raw_price_count,
        "raw_sentiment": raw_sentiment_count,
        STG_PRICES.name: prices_result.row_count,
        STG_SENTIMENT.name: sentiment_result.row_count,
        ASSET_FEATURES.name: fact_result.row_count,
    }
    log.info("row counts: %s", row_counts)
    reports = run_concurrently(
        spark,
        lambda: log_rows("regimes", summaries.regime_counts(fact_result.rows)),
        lambda: log_rows(
            "latest fact rows", summaries.get_latest_fact_rows(fact_result.rows)
        ),
    )
    return CsvRunResult(fact_result.rows, row_counts, *reports)
