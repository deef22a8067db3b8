"""Maintain the staging tables: full refresh, incremental upserts, and rollback of faulty batches."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark import schemas, scratch
from tidemark.functions.times import timestamp_literal
from tidemark.operators import deliveries, incremental, sieve, staging, trades
from tidemark.quality import lineage
from tidemark.schemas import build_schema
from tidemark.session import run_concurrently
from tidemark.sources.lake import (
    OPS,
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
    STG_SENTIMENT,
    STG_TRADES,
    Lake,
)
from tidemark.sources.tables import HighWaterMarks, Table, TableSpec, WriteResult

log = logging.getLogger(__name__)

StagingTransform = Callable[[DataFrame], DataFrame]

# High-water mark key for the latest RAW version that a staging table has fully processed.
_RAW_VERSION_KEY = "raw_version"

REJECTED_PRICES = TableSpec(
    OPS, "rejected_prices", build_schema(schemas.RAW_PRICES, reason="string")
)
REJECTED_TRADES = TableSpec(
    OPS,
    "rejected_trades",
    build_schema(schemas.TRADE_TICKS, reference_price="double", status="string"),
)
# Audit log of the changes made by each rollback. The table's high-water mark keys are the rolled-back batch IDs.
ROLLBACKS = TableSpec(
    OPS,
    "rollbacks",
    build_schema(
        asset_id="string",
        date="date",
        action="string",
        old_close="double",
        new_close="double",
        new_batch_id="string",
    ),
    bookkeeping=build_schema(withdrawn_batch_id="string"),
    append_only=True,
)


def exclude_rolled_back_batches(lake: Lake, raw_prices: DataFrame) -> DataFrame:
    """Filter out rows that belong to rolled-back batches."""
    return deliveries.exclude_batches(raw_prices, lake.table(ROLLBACKS).state().marks)


def overwrite_staged(
    lake: Lake,
    spec: TableSpec,
    df: DataFrame,
    now: datetime,
    marks: HighWaterMarks | None = None,
) -> WriteResult:
    """Overwrite a staging table, setting ``_processed_at`` to ``now``."""
    return lake.table(spec).replace(
        df.withColumn("_processed_at", timestamp_literal(now)), marks
    )


def _refresh(
    lake: Lake,
    source: TableSpec,
    target: TableSpec,
    transform: StagingTransform,
    now: datetime,
) -> WriteResult:
    marks = {_RAW_VERSION_KEY: lake.table(source).state().version}
    observation = Observation()
    raw_df = lake.read(source).observe(observation, F.count("*").alias("rows"))
    result = overwrite_staged(lake, target, transform(raw_df), now, marks)
    # If the output is empty, Spark may have optimised away the observation along with the rest of the plan.
    raw_count = (
        observation.get["rows"] if result.row_count else lake.read(source).count()
    )
    log.info("%s: %d raw rows staged as %d", target.name, raw_count, result.row_count)
    return result


def refresh_prices(lake: Lake, now: datetime, *, clean: bool = True) -> WriteResult:
    """Fully refresh staged prices from RAW. With ``clean=False``, the latest record per key is staged as is."""
    transform = staging.stage_prices if clean else staging.stage_prices_as_delivered
    return _refresh(
        lake,
        RAW_PRICES,
        STG_PRICES,
        lambda df: transform(exclude_rolled_back_batches(lake, df)),
        now,
    )


def refresh_sentiment(lake: Lake, now: datetime, *, clean: bool = True) -> WriteResult:
    """Fully refresh staged sentiment from RAW. With ``clean=False``, the latest record per key is staged as is."""
    transform = (
        staging.stage_sentiment if clean else staging.stage_sentiment_as_delivered
    )
    return _refresh(lake, RAW_SENTIMENT, STG_SENTIMENT, transform, now)


def refresh_all(lake: Lake, now: datetime, *, clean: bool = True) -> None:
    """Fully refresh staged prices and sentiment concurrently."""
    run_concurrently(
        lake.spark,
        lambda: refresh_prices(lake, now, clean=clean),
        lambda: refresh_sentiment(lake, now, clean=clean),
    )


def refresh_trades(lake: Lake, ticks: DataFrame) -> DataFrame:
    """Rebuild the staged and quarantined trade tables from the feed, and return every trade with its ``status``."""
    screened_df = scratch.materialize(trades.screen_trades(ticks))
    is_valid = F.col("status") == trades.OK
    staged, rejected = run_concurrently(
        lake.spark,
        lambda: lake.table(STG_TRADES).replace(screened_df.filter(is_valid)),
        lambda: lake.table(REJECTED_TRADES).replace(screened_df.filter(~is_valid)),
    )
    log.info(
        "%s: %d trades staged, %d in quarantine",
        STG_TRADES.name,
        staged.row_count,
        rejected.row_count,
    )
    return screened_df


def audit_raw_prices(lake: Lake) -> DataFrame:
    """Quarantine the RAW price rows that staging rejects, and return row counts by ingest date and outcome."""
    raw_df = lake.read(RAW_PRICES)
    lake.table(REJECTED_PRICES).replace(lineage.rejected_rows(raw_df))
    return lineage.count_outcomes(raw_df)


def partition_by_day(lake: Lake) -> None:
    """Switch staged prices to daily partitions, so that frequent small merges rewrite days instead of months."""
    table = lake.table(STG_PRICES)
    if (state := table.state()).unit != "day":
        table.replace(table.read(bookkeeping=True), state.marks, unit="day")


def _prepare_merge_source(lake: Lake, raw_df: DataFrame, now: datetime) -> DataFrame:
    candidates = staging.prepare_candidates(exclude_rolled_back_batches(lake, raw_df))
    return candidates.withColumn("_processed_at", timestamp_literal(now)).select(
        STG_PRICES.stored_schema.names
    )


def _merge(
    table: Table,
    source_df: DataFrame,
    partitions: Collection[str],
    marks: HighWaterMarks | None,
) -> WriteResult:
    merged_df = staging.deduplicate_prices(
        table.replaced_by(partitions).union(source_df),
        (*staging.PRICE_PRECEDENCE, "_processed_at"),
    )
    return table.replace_periods(partitions, merged_df, marks, compact=False)


def merge_prices(
    lake: Lake, raw_df: DataFrame, now: datetime, marks: HighWaterMarks | None = None
) -> WriteResult:
    """Upsert RAW rows into staged prices by precedence, rewriting only the partitions with inserts or updates.

    Existing rows outside the source key range are copied without a shuffle.
    """
    table = lake.table(STG_PRICES)
    source_df = _prepare_merge_source(lake, raw_df, now)
    if not table.state().periods:
        return _merge(table, source_df, (), marks)
    target_df = sieve.filter_within_key_range(
        table.replaced_by(table.periods_of(source_df)), source_df
    )
    with scratch.temporarily(
        staging.merge_candidates(source_df, target_df)
    ) as resolved_df:
        partitions = table.periods_of(resolved_df.filter("changed"))
        in_range_df = resolved_df.filter(table.period().isin(partitions)).drop(
            "changed"
        )
        merged_df = sieve.filter_outside_key_range(
            table.replaced_by(partitions), source_df
        ).unionByName(in_range_df)
        return table.replace_periods(partitions, merged_df, marks, compact=False)


def catch_up(lake: Lake, now: datetime) -> None:
    """Sync staged prices and sentiment with RAW in one write each, reading only newly added rows for prices."""

    def get_versions(source: TableSpec, target: TableSpec) -> tuple[int, int]:
        return (
            lake.table(target).state().marks.get(_RAW_VERSION_KEY, 0),
            lake.table(source).state().version,
        )

    def sync_prices() -> None:
        processed, latest = get_versions(RAW_PRICES, STG_PRICES)
        if processed < latest:
            merge_prices(
                lake,
                lake.table(RAW_PRICES).added(processed, latest),
                now,
                {_RAW_VERSION_KEY: latest},
            )

    def sync_sentiment() -> None:
        processed, latest = get_versions(RAW_SENTIMENT, STG_SENTIMENT)
        if processed < latest:
            refresh_sentiment(lake, now)

    run_concurrently(lake.spark, sync_prices, sync_sentiment)


def _partitions_by_load(raw_df: DataFrame, target: Table) -> dict[str, list[str]]:
    """Map each monthly load to the target partitions for which it has valid prices."""
    dates = raw_df.select(
        deliveries.ingest_date(),
        F.when(staging.is_valid_price(), F.col("date")).alias("date"),
    )
    by_load = dates.distinct().groupBy(deliveries.load_name("ingest_date"))
    return dict(by_load.agg(F.collect_set(target.period())).collect())


def merge_pending_loads(lake: Lake, now: datetime) -> list[str]:
    """Merge unprocessed RAW rows one monthly load at a time, oldest first, and return the names of those loads.

    Each load's checkpoint is committed with its rows, so an interrupted run resumes at the first unfinished load.
    """
    source = lake.table(RAW_PRICES)
    target = lake.table(STG_PRICES)
    version = source.state().version
    marks = target.state().marks
    raw_df = source.added(marks.get(_RAW_VERSION_KEY, 0), version)
    load_partitions = _partitions_by_load(raw_df, target)
    pending = [load for load in load_partitions if marks.get(load) != version]
    pending.sort(key=lambda load: (load != deliveries.UNSTAMPED_LOAD, load))
    for load in pending:
        result = _merge(
            target,
            _prepare_merge_source(lake, deliveries.filter_by_load(raw_df, load), now),
            load_partitions[load],
            {load: version},
        )
        log.info("load %s merged: %d staged rows rewritten", load, result.row_count)
    if pending:
        target.mark({_RAW_VERSION_KEY: version})
    return pending


def roll_back_batches(
    lake: Lake, batch_ids: Collection[str], now: datetime
) -> DataFrame:
    """Roll back the given batches in staged prices and return the changes.

    Each affected row is replaced by the next record in precedence order for its key, or deleted if there is none.
    RAW is not modified. The rollback is recorded first, so no later refresh, merge or rollback restores the batches.
    """
    table = lake.table(STG_PRICES)
    rollbacks = lake.table(ROLLBACKS)
    faulty_df = (
        table.read()
        .filter(F.col("_batch_id").isin(*batch_ids))
        .select(*schemas.ASSET_DAY_KEY, "close", "_batch_id")
    )
    remaining_df = deliveries.exclude_batches(
        exclude_rolled_back_batches(lake, lake.read(RAW_PRICES)), batch_ids
    )
    with (
        scratch.temporarily(faulty_df) as affected_df,
        scratch.temporarily(
            incremental.find_replacement_rows(affected_df, remaining_df)
        ) as replacements,
    ):
        if unrecorded_ids := set(batch_ids) - rollbacks.state().marks.keys():
            changes = incremental.rollback_changes(
                affected_df.filter(F.col("_batch_id").isin(unrecorded_ids)),
                replacements,
            )
            rollbacks.append(changes, dict.fromkeys(unrecorded_ids, 1))
        if partitions := table.periods_of(affected_df):
            unaffected_df = deliveries.exclude_batches(
                table.replaced_by(partitions), batch_ids
            )
            repaired_df = unaffected_df.unionByName(
                replacements.withColumn("_processed_at", timestamp_literal(now))
            )
            table.replace_periods(partitions, repaired_df, compact=False)
    changes = rollbacks.read(bookkeeping=True).select(ROLLBACKS.stored_schema.names)
    return changes.filter(F.col("withdrawn_batch_id").isin(*batch_ids))


def roll_back_batch(lake: Lake, batch_id: str, now: datetime) -> DataFrame:
    """Roll back a single batch. See ``roll_back_batches``."""
    return roll_back_batches(lake, [batch_id], now).drop("withdrawn_batch_id")
