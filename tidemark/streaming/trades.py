"""Streaming jobs for the live trade feed.

The feed has at-least-once delivery, and duplicates can arrive arbitrarily late. Each job therefore deduplicates against
a ledger of processed trade IDs. Duplicates share the same event time, so a micro-batch only reads the ledger and output
partitions that its rows fall into.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas, scratch
from tidemark.functions.times import TimeUnit, format_period
from tidemark.operators.trades import is_late, filter_valid_ticks
from tidemark.schemas import build_schema
from tidemark.session import run_concurrently
from tidemark.sources.files import Files
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import CURATED, OPS, Lake
from tidemark.sources.tables import PERIOD, Partitioning, TableSpec
from tidemark.streaming import trade_summaries
from tidemark.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

LEDGER_DIR = "_ledgers"

_TICK = build_schema(traded_at="timestamp_ntz", trade_id="bigint", price="double")

HOURLY_BARS = TableSpec(
    CURATED,
    "hourly_bars",
    build_schema(
        asset_id="string",
        hour_start="timestamp_ntz",
        **dict.fromkeys(("open", "high", "low", "close", "volume"), "double"),
        trades="bigint",
        late_trades="bigint",
    ),
    Partitioning("hour_start", "hour"),
    StructType().add("first_tick", _TICK).add("last_tick", _TICK),
)
LATE_TRADES = TableSpec(OPS, "late_trades", schemas.TRADE_TICKS, append_only=True)
DRAWDOWN_ALERTS = TableSpec(
    CURATED,
    "drawdown_alerts",
    build_schema(
        asset_id="string",
        date="date",
        trade_id="bigint",
        traded_at="timestamp_ntz",
        price="double",
        peak="double",
        breaches="bigint",
    ),
    Partitioning("traded_at", "day"),
)
PARTIAL_SESSIONS = TableSpec(
    CURATED,
    "trading_stretches",
    build_schema(
        asset_id="string",
        session_start="timestamp_ntz",
        session_end="timestamp_ntz",
        trades="bigint",
        notional="double",
    ),
    Partitioning("session_start", "hour"),
)


@contextmanager
def _deduplicate_across_batches(
    lake: Lake, batch: MicroBatch, ticks: DataFrame, unit: TimeUnit
) -> Iterator[tuple[DataFrame, set[str]]]:
    """Yield the deduplicated trades in ``ticks`` that no earlier batch processed, along with their partition periods.

    Their IDs are appended to the ledger, a plain partitioned Parquet dataset treated as a set, once the block succeeds.
    A batch ignores its own ledger entries, so it can be safely retried.
    """
    spark = ticks.sparkSession
    path = lake.path(LEDGER_DIR, batch.stream)
    batch_key = f"{batch.query_id} {batch.number}"
    files = Files(spark, path)
    period_col = format_period(F.col("traded_at"), unit).alias(PERIOD)

    def collect_periods(df: DataFrame) -> set[str]:
        return {period for (period,) in df.select(period_col).distinct().collect()}

    deduplicated = ticks.dropDuplicates(["trade_id"])
    partition_paths = (
        [f"{path}/{PERIOD}={period}" for period in collect_periods(ticks)]
        if files.exists(path)
        else []
    )
    if existing_paths := list(filter(files.exists, partition_paths)):
        ledger = spark.read.schema("trade_id bigint, entry string").parquet(
            *existing_paths
        )
        deduplicated = deduplicated.join(
            ledger.filter(F.col("entry") != batch_key), "trade_id", "left_anti"
        )
    with scratch.temporarily(deduplicated) as trades:
        yield trades, collect_periods(trades)
        entries = trades.select(
            "trade_id", F.lit(batch_key).alias("entry"), period_col
        ).hint("rebalance", PERIOD)
        entries.write.partitionBy(PERIOD).parquet(path, mode="append")


def build_hourly_bars(lake: Lake, inputs: Inputs, pace: Pace = AVAILABLE_NOW) -> None:
    """Incrementally update ``HOURLY_BARS`` and append very late trades to ``LATE_TRADES``."""
    bars_table = lake.table(HOURLY_BARS)
    late_trades_table = lake.table(LATE_TRADES)

    def upsert_bars(batch: MicroBatch, trades: DataFrame, hours: set[str]) -> None:
        if not batch.is_in(bars_table):
            bars_table.replace_periods(
                hours,
                trade_summaries.merge_bars(bars_table.replaced_by(hours), trades),
                batch.mark,
            )

    def append_late_trades(batch: MicroBatch, trades: DataFrame) -> None:
        if not batch.is_in(late_trades_table):
            late_trades_table.append(trades.filter(is_late()), batch.mark)

    def process_batch(batch: MicroBatch) -> None:
        with _deduplicate_across_batches(lake, batch, batch.rows, "hour") as (
            trades,
            hours,
        ):
            run_concurrently(
                lake.spark,
                lambda: upsert_bars(batch, trades, hours),
                lambda: append_late_trades(batch, trades),
            )

    run_stream(
        lake,
        "hourly_bars",
        filter_valid_ticks(inputs.stream("trade_ticks", pace.files_per_batch)),
        process_batch,
        pace,
    )


def raise_drawdown_alerts(
    lake: Lake, inputs: Inputs, prices: DataFrame, pace: Pace = AVAILABLE_NOW
) -> None:
    """Incrementally update ``DRAWDOWN_ALERTS``. Peaks are computed once, at job start, from the staged ``prices``."""
    alerts_table = lake.table(DRAWDOWN_ALERTS)

    def process_batch(peaks: DataFrame, batch: MicroBatch) -> None:
        with scratch.workspace(batch.rows.sparkSession) as materialize:
            breach_days = materialize(
                trade_summaries.find_breach_days(
                    materialize(trade_summaries.compute_daily_lows(batch.rows)), peaks
                )
            )
            with _deduplicate_across_batches(
                lake,
                batch,
                trade_summaries.find_breaching_trades(batch.rows, breach_days),
                "day",
            ) as (new_breaches, days):
                if not batch.is_in(alerts_table):
                    merged = trade_summaries.merge_alerts(
                        alerts_table.replaced_by(days), new_breaches
                    )
                    alerts_table.replace_periods(days, merged, batch.mark)

    ticks = filter_valid_ticks(inputs.stream("trade_ticks", pace.files_per_batch))
    with scratch.temporarily(trade_summaries.compute_peak_periods(prices)) as peaks:
        projected_ticks = ticks.select(
            "trade_id", "asset_id", "date", "traded_at", "price"
        )
        run_stream(
            lake,
            "drawdown_alerts",
            projected_ticks,
            partial(process_batch, peaks),
            pace,
        )


def track_sessions(lake: Lake, inputs: Inputs, pace: Pace = AVAILABLE_NOW) -> None:
    """Incrementally update ``PARTIAL_SESSIONS``, which ``current_sessions`` merges into full sessions.

    A late trade can merge arbitrarily long sessions. Storing partial sessions limits the rewrite to one hourly
    partition.
    """
    partial_sessions_table = lake.table(PARTIAL_SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        with _deduplicate_across_batches(lake, batch, batch.rows, "hour") as (
            trades,
            hours,
        ):
            if not batch.is_in(partial_sessions_table):
                merged = trade_summaries.merge_partial_sessions(
                    partial_sessions_table.replaced_by(hours), trades
                )
                partial_sessions_table.replace_periods(hours, merged, batch.mark)

    ticks = filter_valid_ticks(inputs.stream("trade_ticks", pace.files_per_batch)).drop(
        "venue", "side", "received_at"
    )
    run_stream(lake, "trading_sessions", ticks, process_batch, pace)


def current_sessions(lake: Lake) -> DataFrame:
    """Return each asset's trading sessions to date, including those still open."""
    return trade_summaries.sessionize(lake.read(PARTIAL_SESSIONS))
