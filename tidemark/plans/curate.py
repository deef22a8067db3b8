"""Build the curated layer from staged data by full rebuild, upsert or incremental refresh."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas, scratch
from tidemark.analytics import intraday
from tidemark.functions.times import as_utc, timestamp_literal
from tidemark.operators import (
    curated,
    deliveries,
    features,
    incremental,
    point_in_time,
    sieve,
    staging,
)
from tidemark.operators.frames import empty_frame, union_all
from tidemark.operators.upsert import (
    validate_keys_and_get_groups,
    join_target_and_source,
    resolve_merge_actions,
    upsert,
)
from tidemark.plans.stage import ROLLBACKS, exclude_rolled_back_batches
from tidemark.schemas import ASSET_DAY_KEY
from tidemark.session import run_concurrently
from tidemark.sources.lake import (
    ASSET_FEATURES,
    CURATED,
    DIM_ASSET,
    FACT_MARKET_DAILY,
    MART_VOLATILITY,
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
    STG_SENTIMENT,
    Lake,
)
from tidemark.sources.tables import HighWaterMarks, Table, TableSpec, WriteResult

log = logging.getLogger(__name__)

# Input columns of a fact row. The return and range columns are derived from these.
_FACT_INPUTS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "market_cap",
    "fear_greed",
    "previous_close",
)
# Lookback days per required row. Enough to fill the window frame for nearly all assets; the rest are read further back.
_EXPECTED_DAYS_PER_ROW = 2

# Reads the staged prices between a start and an end date. None leaves that side unbounded.
PriceRangeReader = Callable[[date | None, date | None], DataFrame]


def _with_updated_at(df: DataFrame, now: datetime) -> DataFrame:
    return df.withColumn("_updated_at", timestamp_literal(now))


def _replace(lake: Lake, spec: TableSpec, df: DataFrame) -> WriteResult:
    result = lake.table(spec).replace(df)
    log.info("%s: %d rows", spec.name, result.row_count)
    return result


def build_dimension(
    lake: Lake, prices: DataFrame, now: datetime, *, per_label: bool = False
) -> WriteResult:
    """Rebuild the dimension with one row per asset or, if ``per_label``, per asset and historical symbol and name."""
    spans = curated.label_spans(prices)
    return _replace(
        lake,
        DIM_ASSET,
        _with_updated_at(spans if per_label else curated.current_assets(spans), now),
    )


def build_fact(
    lake: Lake, prices: DataFrame, sentiment: DataFrame, now: datetime
) -> WriteResult:
    """Rebuild the narrow daily fact table."""
    return _replace(
        lake,
        FACT_MARKET_DAILY,
        _with_updated_at(curated.daily_fact(prices, sentiment), now),
    )


def build_features(lake: Lake, prices: DataFrame, sentiment: DataFrame) -> WriteResult:
    """Rebuild the wide fact table."""
    return _replace(lake, ASSET_FEATURES, curated.wide_fact(prices, sentiment))


def build_models(lake: Lake, now: datetime, *, per_label: bool = False) -> None:
    """Rebuild the dimension and fact tables from the staging views. The mart is a view over both."""
    prices = lake.staged_prices()
    sentiment = lake.staged_sentiment()
    run_concurrently(
        lake.spark,
        lambda: build_dimension(lake, prices, now, per_label=per_label),
        lambda: build_fact(lake, prices, sentiment, now),
    )
    lake.table(MART_VOLATILITY).create()


def build_liquidity(lake: Lake, ticks: DataFrame, prices: DataFrame) -> WriteResult:
    """Rebuild the liquidity mart."""
    return lake.publish(
        CURATED, "mart_liquidity", intraday.compute_liquidity(ticks, prices)
    )


def build_feature_history(lake: Lake) -> WriteResult:
    """Rebuild the point-in-time features as of each morning. Only the final values exclude rolled-back batches."""
    raw_prices = lake.read(RAW_PRICES)
    raw_sentiment = lake.read(RAW_SENTIMENT)
    final_prices = staging.stage_prices(
        exclude_rolled_back_batches(lake, raw_prices), through="close"
    )
    return lake.publish(
        CURATED,
        "feature_history",
        point_in_time.feature_history(raw_prices, raw_sentiment, final_prices),
    )


def merge_dimension(lake: Lake, assets: DataFrame, now: datetime) -> WriteResult:
    """Upsert one row per asset. Existing assets keep their ``first_seen_date``, and no rows are deleted."""
    table = lake.table(DIM_ASSET)
    merge_keys = ["asset_id"]
    validate_keys_and_get_groups(assets, merge_keys, table.period())
    return table.replace(
        upsert(
            table.read(),
            _with_updated_at(assets, now),
            merge_keys,
            insert_only=["first_seen_date"],
        )
    )


def merge_fact(
    lake: Lake, prices: DataFrame, sentiment: DataFrame, now: datetime
) -> WriteResult:
    """Upsert fact rows for the staged prices into their partitions, recording each row's ``action`` as metadata.

    Matched rows have all columns updated, and no rows are deleted. Source and target are joined in a single shuffle by
    asset, which the window for computing returns reuses.
    """
    table = lake.table(FACT_MARKET_DAILY)
    partitions, _ = run_concurrently(
        lake.spark,
        lambda: validate_keys_and_get_groups(prices, ASSET_DAY_KEY, table.period()),
        lambda: validate_keys_and_get_groups(sentiment, ["date"], table.period()),
    )
    joined = join_target_and_source(
        table.replaced_by(partitions),
        prices.select(*ASSET_DAY_KEY, *schemas.AMOUNT_COLUMNS),
        ASSET_DAY_KEY,
        "asset_id",
    )
    preceding_window = features.asset_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_close = F.last("new", ignorenulls=True).over(preceding_window)["close"]
    metrics = _with_updated_at(
        curated.with_daily_metrics(
            joined.select("*", "new.*"), sentiment, previous_close
        ),
        now,
    )
    value_columns = [
        name
        for name in (*table.spec.schema.names, "previous_close")
        if name not in ASSET_DAY_KEY
    ]
    joined = metrics.withColumn(
        "new", F.when(F.isnotnull("new"), F.struct(*value_columns))
    )
    return table.replace_periods(
        partitions, resolve_merge_actions(joined, ASSET_DAY_KEY, compare=_FACT_INPUTS)
    )


def refresh_features(
    lake: Lake, read_prices: PriceRangeReader, sentiment: DataFrame, since: datetime
) -> DataFrame:
    """Upsert and return the wide fact rows that rollbacks or data ingested ``since`` the last build may have changed.

    ``read_prices`` and ``sentiment`` provide the current staged data. Rows removed by a rollback are deleted.
    """
    table = lake.table(ASSET_FEATURES)
    rollbacks = lake.table(ROLLBACKS)
    new_raw = deliveries.since(
        lake.table(RAW_PRICES).between(as_utc(since).date()), since
    )
    rollback_version = rollbacks.state().version
    new_rollbacks = rollbacks.added(
        table.state().marks.get(ROLLBACKS.name, 0), rollback_version
    )
    keys = (
        staging.filter_valid_prices(new_raw)
        .select(*ASSET_DAY_KEY)
        .union(new_rollbacks.select(*ASSET_DAY_KEY))
    )
    previous_sentiment = staging.stage_sentiment(
        deliveries.before(lake.read(RAW_SENTIMENT), since)
    )
    revised_dates = incremental.find_revised_sentiment_dates(
        previous_sentiment, sentiment
    )
    with scratch.temporarily(keys.distinct()) as changed_keys:
        affected_rows = _recompute_affected_rows(
            table,
            changed_keys,
            revised_dates,
            read_prices,
            sentiment,
            scratch.materialize,
        )
        _apply_fact_changes(
            table, changed_keys, affected_rows, {ROLLBACKS.name: rollback_version}
        )
    return affected_rows


def refresh_incremental(lake: Lake, now: datetime) -> None:
    """Incrementally refresh the dimension, the daily fact and, if already built, the wide fact from staging.

    Each table records the staging versions it has processed and checks only the partitions rewritten since then by a
    merge or rollback. The result matches a full rebuild, and an interrupted run resumes with the remaining tables.
    Rows with a null asset or date, which only uncleaned staging retains, are not tracked and require a full rebuild.
    """
    fact_specs = [
        FACT_MARKET_DAILY,
        *([ASSET_FEATURES] if lake.table(ASSET_FEATURES).state().version else []),
    ]
    run_concurrently(
        lake.spark,
        partial(_refresh_dimension_incremental, lake, now),
        *(partial(_refresh_fact_incremental, lake, spec, now) for spec in fact_specs),
    )
    lake.table(MART_VOLATILITY).create()


def _get_staged_versions(lake: Lake) -> HighWaterMarks:
    return {
        spec.name: lake.table(spec).state().version
        for spec in (STG_PRICES, STG_SENTIMENT)
    }


def _find_unchanged_partitions(source: Table, target: Table) -> set[str]:
    """Return the staging partitions that have not changed since ``target`` was last refreshed."""
    high_water_mark = target.state().marks.get(STG_PRICES.name, 0)
    return {
        name
        for name, version in source.state().periods.items()
        if version <= high_water_mark
    }


def _refresh_dimension_incremental(lake: Lake, now: datetime) -> None:
    """Refresh the dimension from each asset's first and last date. Scan all prices only if one of those was removed."""
    source = lake.table(STG_PRICES)
    target = lake.table(DIM_ASSET)
    marks = _get_staged_versions(lake)
    if target.state().marks.get(STG_PRICES.name) == marks[STG_PRICES.name]:
        return
    unchanged_partitions = _find_unchanged_partitions(source, target)
    existing_assets = target.read().select(schemas.DIM_ASSET.names)
    rewritten_prices = staging.price_view(
        source.replaced_by(source.state().periods.keys() - unchanged_partitions)
    )
    endpoints = curated.span_endpoints(existing_assets)
    is_unchanged = source.period().isin(unchanged_partitions)
    if (
        unchanged_partitions
        and endpoints.filter(~is_unchanged)
        .join(rewritten_prices, list(ASSET_DAY_KEY), "left_anti")
        .isEmpty()
    ):
        prices = union_all([endpoints.filter(is_unchanged), rewritten_prices])
    else:
        prices = lake.staged_prices()
    target.replace(
        _with_updated_at(curated.current_assets(curated.label_spans(prices)), now),
        marks,
    )


def _refresh_fact_incremental(lake: Lake, spec: TableSpec, now: datetime) -> None:
    source = lake.table(STG_PRICES)
    target = lake.table(spec)
    marks = _get_staged_versions(lake)
    target_state = target.state()
    sentiment = lake.staged_sentiment()
    unchanged_partitions = _find_unchanged_partitions(source, target)
    if marks.items() <= target_state.marks.items():
        return
    if not unchanged_partitions or target_state.unit != source.state().unit:
        target.replace(
            _with_updated_at(
                _build_fact_rows(spec, lake.staged_prices(), sentiment), now
            ),
            marks,
            source.state().unit,
        )
        return
    changed_partitions = (
        source.state().periods.keys() | target_state.periods.keys()
    ) - unchanged_partitions
    keys = incremental.find_changed_keys(
        staging.price_view(source.replaced_by(changed_partitions)),
        target.replaced_by(changed_partitions),
    )
    is_sentiment_current = (
        target_state.marks.get(STG_SENTIMENT.name) == marks[STG_SENTIMENT.name]
    )
    rows_to_check = (
        empty_frame(lake.spark, spec.schema) if is_sentiment_current else target.read()
    )
    with scratch.workspace(lake.spark) as materialize:
        changed_keys = materialize(keys)
        revised_dates = materialize(
            incremental.find_stale_sentiment_dates(rows_to_check, sentiment)
        )
        affected_rows = _with_updated_at(
            _recompute_affected_rows(
                target,
                changed_keys,
                revised_dates,
                lake.staged_prices,
                sentiment,
                materialize,
            ),
            now,
        )
        _apply_fact_changes(target, changed_keys, affected_rows, marks)


def _build_fact_rows(
    spec: TableSpec, prices: DataFrame, sentiment: DataFrame
) -> DataFrame:
    daily_metrics = curated.with_daily_metrics(prices, sentiment)
    return (
        features.with_rolling_risk(daily_metrics)
        if spec is ASSET_FEATURES
        else daily_metrics
    )


def _read_affected_histories(
    changed_keys: DataFrame, read_prices: PriceRangeReader, lookback_rows: int
) -> DataFrame:
    """Read prices for the assets in ``changed_keys``, with their ``touched_days`` and ``lookback_rows`` preceding rows.

    Prices well before an asset's first change are shuffled only if its lookback extends that far.
    """
    lookback = timedelta(days=_EXPECTED_DAYS_PER_ROW * lookback_rows)
    date_bounds = changed_keys.agg(F.min("date"), F.max("date")).first()
    earliest_start, latest_start = (
        max(day or date.max, date.min + 2 * lookback) - lookback for day in date_bounds
    )
    histories = sieve.filter_within_key_range(
        read_prices(earliest_start, None), changed_keys, lookback.days, math.inf
    )
    affected_assets = incremental.find_affected_assets(
        changed_keys, histories, lookback_rows
    )
    extended_lookback_keys = affected_assets.filter("looks_back").select(
        "asset_id", F.array_min("touched_days").alias("date")
    )
    if not extended_lookback_keys.isEmpty():
        skipped_prices = sieve.filter_outside_key_range(
            read_prices(earliest_start, latest_start),
            changed_keys,
            lookback.days,
            math.inf,
        )
        older_prices = read_prices(None, earliest_start - timedelta(days=1)).union(
            skipped_prices
        )
        histories = histories.union(
            sieve.filter_within_key_range(
                older_prices, extended_lookback_keys, math.inf, math.inf
            )
        )
    return histories.join(affected_assets, "asset_id")


def _recompute_affected_rows(
    table: Table,
    changed_keys: DataFrame,
    revised_dates: DataFrame,
    read_prices: PriceRangeReader,
    sentiment: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute and materialize the fact rows affected by ``changed_keys`` or by revised sentiment."""
    lookback_rows = features.LONG_FRAME_ROWS if table.spec is ASSET_FEATURES else 1
    fact_rows = _build_fact_rows(
        table.spec,
        incremental.flag_affected_rows(
            _read_affected_histories(changed_keys, read_prices, lookback_rows),
            lookback_rows,
        ),
        sentiment,
    )
    recomputed_rows = materialize(
        fact_rows.filter("reached").to(table.spec.stored_schema)
    )
    if not (partitions := table.periods_of(revised_dates)):
        return recomputed_rows
    sentiment_updates = incremental.with_revised_sentiment(
        table.replaced_by(partitions), sentiment, revised_dates
    )
    already_updated = recomputed_rows.join(
        F.broadcast(revised_dates), "date", "left_semi"
    )
    return recomputed_rows.unionByName(
        materialize(
            sentiment_updates.join(already_updated, list(ASSET_DAY_KEY), "left_anti")
        )
    )


def _apply_fact_changes(
    table: Table,
    changed_keys: DataFrame,
    affected_rows: DataFrame,
    marks: HighWaterMarks,
) -> None:
    """Delete ``changed_keys`` from a fact table and upsert ``affected_rows``, rewriting only their partitions."""
    keys = changed_keys.select(*ASSET_DAY_KEY).union(
        affected_rows.select(*ASSET_DAY_KEY)
    )
    partitions = table.periods_of(keys)
    unchanged_rows = sieve.anti_join(table.replaced_by(partitions), keys)
    result = table.replace_periods(
        partitions,
        unchanged_rows.union(affected_rows.select(unchanged_rows.columns)),
        marks,
        compact=False,
    )
    log.info("%s: %d rows rewritten", table.spec.name, result.row_count)
