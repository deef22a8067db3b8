"""Streaming versions of price ingestion, staging and the null gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import utc_now
from tidemark.operators.ingest import DAILY
from tidemark.operators.upsert import upsert
from tidemark.plans import loads, stage
from tidemark.quality import gates
from tidemark.schemas import build_schema
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import OPS, RAW_PRICES, Lake
from tidemark.sources.tables import TableSpec
from tidemark.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

INGEST_MONITOR = TableSpec(
    OPS,
    "ingest_monitor",
    build_schema(
        window_start="timestamp_ntz",
        window_end="timestamp_ntz",
        row_count="bigint",
        null_rows="bigint",
        non_positive_rows="bigint",
        passed="boolean",
    ),
)

# The monitor's state grows by 24 rows a day at any input rate, because each task pre-aggregates its rows.
_MONITOR_STATE_PARTITIONS = 2


def ingest_prices(lake: Lake, inputs: Inputs, pace: Pace = AVAILABLE_NOW) -> None:
    """Ingest daily price responses as they land. Replays are idempotent, as API calls already in RAW are skipped."""
    payloads = inputs.stream("price_payloads", pace.files_per_batch).filter(
        F.col("job_name") == DAILY.name
    )
    run_stream(
        lake,
        "ingest_prices",
        payloads,
        lambda batch: loads.load_price_responses(lake, batch.rows, inputs, DAILY),
        pace,
    )


def stage_prices(lake: Lake, pace: Pace = AVAILABLE_NOW) -> None:
    """Merge new RAW rows into staged prices. Arrival order and replays do not affect which record is kept per key."""
    stage.partition_by_day(lake)
    raw_prices = lake.table(RAW_PRICES).stream(pace.files_per_batch)
    run_stream(
        lake,
        "stage_prices",
        raw_prices,
        lambda batch: stage.merge_prices(lake, batch.rows, utc_now()),
        pace,
    )


def count_nulls_by_window(raw_prices: DataFrame) -> DataFrame:
    """Compute the null gate counts over ingestion-time windows that slide by one hour."""
    window = F.window(
        "_ingested_at", f"{gates.LOAD_NULL_WINDOW // gates.HOUR} hours", "1 hour"
    )
    return (
        raw_prices.groupBy(window)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(gates.has_critical_null("raw_prices")).alias("null_rows"),
            F.count_if(F.col("close") <= 0).alias("non_positive_rows"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "passed": F.col("null_rows") == 0,
            }
        )
        .select(INGEST_MONITOR.schema.names)
    )


def monitor_ingest(lake: Lake, pace: Pace = AVAILABLE_NOW) -> None:
    """Upsert each updated window into ``INGEST_MONITOR``. Running counts are kept in Spark's state store."""
    monitor_table = lake.table(INGEST_MONITOR)
    raw_table = lake.with_settings(
        {"spark.sql.shuffle.partitions": str(_MONITOR_STATE_PARTITIONS)}
    ).table(RAW_PRICES)

    def process_batch(batch: MicroBatch) -> None:
        monitor_table.replace(
            upsert(monitor_table.read(), batch.rows, ["window_start"])
        )

    window_counts = count_nulls_by_window(raw_table.stream(pace.files_per_batch))
    run_stream(
        lake, "ingest_monitor", window_counts, process_batch, pace, output_mode="update"
    )
