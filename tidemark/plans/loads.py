"""Load landed API responses and exchange trades into RAW.

Every RAW row records the API request it came from, and loads are atomic. This makes them idempotent: a rerun ingests
only the responses that are not yet in RAW.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas, scratch
from tidemark.operators import ingest, trades
from tidemark.operators.frames import union_all
from tidemark.schemas import build_schema
from tidemark.session import run_concurrently
from tidemark.sources import csv_files, payloads
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import OPS, RAW_PRICES, RAW_SENTIMENT, Lake
from tidemark.sources.tables import PERIOD, AppendOnlyTable, TableSpec, WriteResult

log = logging.getLogger(__name__)

FAILED_PRICE_RESPONSES = TableSpec(
    OPS,
    "failed_price_answers",
    build_schema(schemas.PRICE_PAYLOADS, reason="string"),
    append_only=True,
)
FAILED_SENTIMENT_RESPONSES = TableSpec(
    OPS,
    "failed_sentiment_answers",
    build_schema(schemas.SENTIMENT_PAYLOADS, reason="string"),
    append_only=True,
)

_BAR_DEDUP_KEYS = (
    *schemas.ASSET_DAY_KEY,
    "open",
    "high",
    "low",
    "close",
    "_ingested_at",
    "_batch_id",
)


@dataclass(frozen=True)
class LoadResult:
    """The rows a load appended to RAW and the responses it quarantined."""

    appended: WriteResult
    failed: WriteResult


def _filter_new_rows(
    df: DataFrame, table: AppendOnlyTable, keys: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Return the rows whose ``keys`` are not in the table, scanning only the matching partitions."""
    if not table.state().version:
        return df
    return df.join(
        _read_matching_partitions(df, table).select(*keys).distinct(),
        list(keys),
        "left_anti",
    )


def _read_matching_partitions(df: DataFrame, table: AppendOnlyTable) -> DataFrame:
    """Read the table partitions that the rows of ``df`` belong to."""
    existing_rows = table.read(bookkeeping=True)
    return (
        existing_rows.filter(F.col(PERIOD).isin(table.periods_of(df)))
        if table.spec.partitioning
        else existing_rows
    )


def _filter_new_responses(
    responses: DataFrame, raw_table: AppendOnlyTable
) -> DataFrame:
    return _filter_new_rows(
        responses.withColumn("_ingested_at", F.col("fetched_at")), raw_table
    ).drop("_ingested_at")


def read_rows_for_responses(
    lake: Lake, spec: TableSpec, responses: DataFrame
) -> DataFrame:
    """Read the RAW rows that came from the given responses, regardless of which load appended them."""
    fetch_keys = responses.select("fetch_id", F.col("fetched_at").alias("_ingested_at"))
    return _read_matching_partitions(fetch_keys, lake.table(spec)).join(
        fetch_keys, "fetch_id", "left_semi"
    )


def _filter_failed_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.isnotnull("reason"))


def _drop_successful_bodies(responses: DataFrame) -> DataFrame:
    """Null out ``body`` for successful responses.

    Parsing is the expensive part of a load, so its output is materialized for reuse. Only failed bodies are needed.
    """
    return responses.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def _append_and_quarantine(
    raw_table: AppendOnlyTable,
    raw_rows: DataFrame,
    quarantine_table: AppendOnlyTable,
    responses: DataFrame,
) -> LoadResult:
    result = LoadResult(
        *run_concurrently(
            raw_table.spark,
            lambda: raw_table.append(raw_rows),
            lambda: quarantine_table.append(
                _filter_new_rows(_filter_failed_responses(responses), quarantine_table)
            ),
        )
    )
    log.info(
        "%s: %d rows appended, %d answers failed",
        raw_table.spec.name,
        result.appended.row_count,
        result.failed.row_count,
    )
    return result


def load_price_responses(
    lake: Lake, responses: DataFrame, inputs: Inputs, job: ingest.PriceJob
) -> LoadResult:
    """Append the price points from the job's new responses. Metadata and asset lists come from ``inputs``."""
    raw_table = lake.table(RAW_PRICES)
    new_responses = _filter_new_responses(
        responses.filter(F.col("job_name") == job.name), raw_table
    )
    with scratch.temporarily(
        _drop_successful_bodies(payloads.parse_price_responses(new_responses))
    ) as parsed_responses:
        tracked_responses = ingest.filter_tracked_assets(
            parsed_responses, inputs.read("tracked_assets"), job
        )
        # Fetch IDs are usually sequential, so filtering on their range avoids parsing metadata from other loads.
        in_fetch_range = F.col("fetch_id").between(
            *parsed_responses.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        )
        raw_rows = ingest.raw_price_rows(
            tracked_responses,
            inputs.read("asset_meta_payloads").filter(in_fetch_range),
            job,
        )
        return _append_and_quarantine(
            raw_table, raw_rows, lake.table(FAILED_PRICE_RESPONSES), parsed_responses
        )


def load_prices(lake: Lake, inputs: Inputs) -> LoadResult:
    """Run the daily price load."""
    return load_price_responses(
        lake, inputs.read_for_parsing("price_payloads"), inputs, ingest.DAILY
    )


def backfill_prices(lake: Lake, inputs: Inputs) -> LoadResult:
    """Load a year of history and write per-asset counts of loaded points and failed responses to ``backfill_report``.

    The report covers all RAW and quarantined rows for the landed responses, including those from earlier attempts.
    """
    result = load_price_responses(
        lake, inputs.read_for_parsing("price_payloads"), inputs, ingest.BACKFILL
    )
    responses = inputs.read("price_payloads").filter(
        F.col("job_name") == ingest.BACKFILL.name
    )
    failures = (
        lake.read(FAILED_PRICE_RESPONSES)
        .join(responses, "fetch_id", "left_semi")
        .select("asset_id", "reason")
    )
    outcomes = union_all(
        [
            read_rows_for_responses(lake, RAW_PRICES, responses).select(
                "asset_id", "point_no"
            ),
            failures,
        ]
    )
    count_exprs = [
        F.count("point_no").alias("points"),
        F.count("reason").alias("failed_answers"),
    ]
    report = lake.publish(
        OPS, "backfill_report", outcomes.groupBy("asset_id").agg(*count_exprs)
    )
    total_points = report.rows.agg(F.zeroifnull(F.sum("points"))).first()[0]
    log.info(
        "backfill: RAW holds %d points of %d assets", total_points, report.row_count
    )
    return result


def load_sentiment(
    lake: Lake, inputs: Inputs, job_name: str | None = None
) -> LoadResult:
    """Append the entries from new sentiment responses for one job, or for all jobs if ``job_name`` is None."""
    responses = inputs.read("sentiment_payloads")
    return load_sentiment_responses(
        lake,
        (
            responses
            if job_name is None
            else responses.filter(F.col("job_name") == job_name)
        ),
    )


def load_sentiment_responses(lake: Lake, responses: DataFrame) -> LoadResult:
    """Append the sentiment entries from the responses that have not been loaded yet."""
    raw_table = lake.table(RAW_SENTIMENT)
    with scratch.temporarily(
        _drop_successful_bodies(
            payloads.parse_sentiment_responses(
                _filter_new_responses(responses, raw_table)
            )
        )
    ) as parsed_responses:
        return _append_and_quarantine(
            raw_table,
            ingest.raw_sentiment_rows(parsed_responses),
            lake.table(FAILED_SENTIMENT_RESPONSES),
            parsed_responses,
        )


def quarantine_price_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Quarantine the failed responses of all jobs and return them with ``reason`` and ``recovered`` columns."""
    parsed_responses = scratch.materialize(
        _drop_successful_bodies(
            payloads.parse_price_responses(responses).drop("content")
        )
    )
    quarantine_table = lake.table(FAILED_PRICE_RESPONSES)
    quarantine_table.append(
        _filter_new_rows(_filter_failed_responses(parsed_responses), quarantine_table)
    )
    return _filter_failed_responses(ingest.with_recovered_flag(parsed_responses))


def quarantine_csv_lines(lake: Lake, parsed_lines: DataFrame) -> DataFrame:
    """Write malformed lines with their raw text to ``malformed_price_lines`` and return all lines without the text."""
    is_malformed = F.col("status") == csv_files.MALFORMED
    lines = scratch.materialize(
        parsed_lines.withColumn("line", F.when(is_malformed, F.col("line")))
    )
    quarantined = lake.publish(
        OPS,
        "malformed_price_lines",
        lines.filter(is_malformed).drop("status", *schemas.RAW_PRICES.names),
    )
    log.info("%d malformed lines put in quarantine", quarantined.row_count)
    return lines.drop("line")


def load_trade_bars(lake: Lake, ticks: DataFrame) -> DataFrame:
    """Append daily bars to RAW as an additional price source and return them.

    Bars already in RAW are skipped. A bar changed by late-arriving trades is appended as a new record. Its ingestion
    timestamp may be unchanged, so the batch ID encodes the trade count as a tiebreaker: staging deduplication keeps
    the bar with more trades.
    """
    raw_table = lake.table(RAW_PRICES)
    bars = scratch.materialize(trades.daily_bars(ticks))
    incoming_bars = bars.withColumn(
        "_batch_id", F.format_string("trades_%015d", "trades")
    ).to(schemas.RAW_PRICES)
    # Floating-point sums vary slightly with summation order, so compare volumes in single precision.
    dedup_key = F.struct(
        *_BAR_DEDUP_KEYS, F.col("volume").cast("float").alias("volume")
    )
    existing_keys = (
        _read_matching_partitions(incoming_bars, raw_table)
        .filter(F.col("_source") == trades.TRADE_SOURCE)
        .select(dedup_key.alias("known"))
    )
    new_bars = incoming_bars.join(
        existing_keys, dedup_key == F.col("known"), "left_anti"
    )
    log.info(
        "%s: %d bars appended",
        raw_table.spec.name,
        raw_table.append(new_bars).row_count,
    )
    return bars
