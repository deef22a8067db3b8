"""Track each asset's current volatility, drawdown and regime as prices and corrections arrive.

Spark's state store holds the most recent days for each asset. A micro-batch processes only the assets it contains,
and appends updates only for those whose closing prices changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark import schemas
from tidemark.functions.times import EPOCH, timestamp_literal
from tidemark.operators import features, staging
from tidemark.operators.dedup import deduplicate_by_key
from tidemark.schemas import build_schema
from tidemark.sources.lake import CURATED, RAW_PRICES, Lake
from tidemark.sources.tables import VERSION, TableSpec
from tidemark.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

# The previous row's regime needs a full window of returns, and the first return needs one earlier close. Older days
# are safe to evict, because incoming records add or replace days but never delete them.
STATE_HISTORY_DAYS = features.LONG_FRAME_ROWS + 2

_METRICS = build_schema(
    build_schema(date="date", close="double", return_1d="double"),
    schemas.ROLLING_RISK,
    previous_regime="string",
)
REGIME_UPDATES = TableSpec(
    CURATED,
    "regime_updates",
    build_schema(build_schema(asset_id="string"), _METRICS, micro_batch="bigint"),
    append_only=True,
)

_DELIVERY_COLUMNS = ["day", "stamp", "batch", "close"]
_STATE_SCHEMA = (
    "day array<int>, stamp array<bigint>, batch array<string>, close array<double>"
)
_CHANGE_SCHEMA = "asset_id string, day array<int>, close array<double>"

# State grows with the number of assets, so use RocksDB to keep it off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_regimes(lake: Lake, pace: Pace = AVAILABLE_NOW) -> None:
    """Append metrics to ``REGIME_UPDATES`` for the assets changed by each micro-batch of RAW prices."""
    updates_table = lake.table(REGIME_UPDATES)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(updates_table):
            # The output is already committed, but the replayed batch must still be evaluated to update the state store.
            batch.rows.write.format("noop").mode("overwrite").save()
        else:
            updates_table.append(
                _compute_latest_metrics(batch.rows).withColumn(
                    "micro_batch", F.lit(batch.number)
                ),
                batch.mark,
            )

    records = _to_sortable_records(
        lake.with_settings(_STATE_STORE_CONFIG)
        .table(RAW_PRICES)
        .stream(pace.files_per_batch)
    )
    # Deduplicate and trim before the shuffle, so a skewed asset does not overload the task that holds its state.
    grouped = records.mapInPandas(
        lambda batches: map(_deduplicate_and_trim, batches), records.schema
    ).groupBy("asset_id")
    changes = grouped.applyInPandasWithState(
        _update_asset_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    run_stream(lake, "regime_state", changes, process_batch, pace, output_mode="update")


def current_regimes(lake: Lake) -> DataFrame:
    """Return the latest committed metrics for each asset."""
    updates = lake.table(REGIME_UPDATES).read(bookkeeping=True)
    return deduplicate_by_key(updates, ["asset_id"], [VERSION, *_METRICS.names]).drop(
        VERSION
    )


def _to_sortable_records(raw_prices: DataFrame) -> DataFrame:
    """Convert valid price records to non-null primitive values that sort in the same order as in staging."""
    microseconds = (
        (F.col("_ingested_at") - timestamp_literal(EPOCH)).cast("decimal(20,6)")
        * 1_000_000
    ).cast("bigint")
    return staging.filter_valid_prices(raw_prices).select(
        "asset_id",
        F.unix_date("date").alias("day"),
        F.coalesce(microseconds, F.lit(-(2**63))).alias("stamp"),
        F.coalesce(F.concat(F.lit("+"), "_batch_id"), F.lit("")).alias("batch"),
        "close",
    )


def _deduplicate_and_trim(offers: pd.DataFrame) -> pd.DataFrame:
    deduplicated = offers.sort_values(_DELIVERY_COLUMNS).drop_duplicates(
        ["asset_id", "day"], keep="last"
    )
    return deduplicated.groupby("asset_id", sort=False).tail(STATE_HISTORY_DAYS)


def _update_asset_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new records into an asset's state, keeping the latest per day, and emit its closes if any changed."""
    previous_history = history = list(zip(*state.get)) if state.exists else []
    for pdf in batches:
        sorted_records = sorted(
            [*history, *zip(*(pdf[name].tolist() for name in _DELIVERY_COLUMNS))]
        )
        history = list({record[0]: record for record in sorted_records}.values())[
            -STATE_HISTORY_DAYS:
        ]
    days, _, _, closes = columns = tuple(map(list, zip(*history)))
    if history != previous_history:
        state.update(columns)
    if list(zip(days, closes)) != [
        (day, close) for day, _, _, close in previous_history
    ]:
        yield pd.DataFrame({"asset_id": key, "day": [days], "close": [closes]})


def _compute_latest_metrics(changes: DataFrame) -> DataFrame:
    closes = changes.select("asset_id", F.inline(F.arrays_zip("day", "close")))
    window = features.asset_window()
    return (
        features.with_risk(closes.withColumn("date", F.date_from_unix_date("day")))
        .withColumns(
            {
                "previous_regime": F.lag("volatility_regime").over(window),
                "next": F.lead("day").over(window),
            }
        )
        .where(F.isnull("next"))
    )
