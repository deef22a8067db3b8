"""The data lake: RAW, STAGED and CURATED tables under one root path.

In addition, SERVING holds the dashboard data and OPS holds the quarantine tables and reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.functions.times import utc_now
from tidemark.operators import curated, staging
from tidemark.schemas import build_schema
from tidemark.session import with_settings
from tidemark.sources.files import Files
from tidemark.sources.tables import (
    AppendOnlyTable,
    Partitioning,
    Table,
    TableSpec,
    WriteResult,
    read_latest_state,
)

RAW, STAGED, CURATED, SERVING, OPS = LAYERS = (
    "RAW",
    "STAGED",
    "CURATED",
    "SERVING",
    "OPS",
)

# RAW is validated and deduplicated by ingestion day. Other layers default to monthly partitions; streams use daily.
BY_INGEST_DAY = Partitioning("_ingested_at", "day")
BY_MONTH = Partitioning("date", "month")

_PROCESSED_AT = build_schema(_processed_at="timestamp_ntz")
_UPDATED_AT = build_schema(_updated_at="timestamp_ntz")
_ORIGIN = build_schema(fetch_id="bigint", point_no="int")
_MERGE_ACTION = build_schema(action="string")

RAW_PRICES = TableSpec(
    RAW, "raw_prices", schemas.RAW_PRICES, BY_INGEST_DAY, _ORIGIN, append_only=True
)
RAW_SENTIMENT = TableSpec(
    RAW, "raw_sentiment", schemas.RAW_SENTIMENT, bookkeeping=_ORIGIN, append_only=True
)
STG_PRICES = TableSpec(
    STAGED,
    "stg_prices",
    build_schema(schemas.STAGED_PRICES, _PROCESSED_AT),
    BY_MONTH,
    build_schema(_ingested_at="timestamp_ntz", _first_ingested_at="timestamp_ntz"),
)
STG_SENTIMENT = TableSpec(
    STAGED, "stg_sentiment", build_schema(schemas.STAGED_SENTIMENT, _PROCESSED_AT)
)
STG_TRADES = TableSpec(
    STAGED, "stg_trades", schemas.TRADE_TICKS, Partitioning("traded_at", "month")
)
DIM_ASSET = TableSpec(
    CURATED,
    "dim_asset",
    build_schema(schemas.DIM_ASSET, _UPDATED_AT),
    bookkeeping=_MERGE_ACTION,
)
FACT_MARKET_DAILY = TableSpec(
    CURATED,
    "fact_market_daily",
    build_schema(schemas.DAILY_FACT, _UPDATED_AT),
    BY_MONTH,
    build_schema(_MERGE_ACTION, previous_close="double"),
)
MART_VOLATILITY = TableSpec(CURATED, "mart_volatility", schemas.MART)
ASSET_FEATURES = TableSpec(CURATED, "asset_features", schemas.WIDE_FACT, BY_MONTH)

# Objects created during setup and checked when verifying a load. All other tables are created on first write.
CORE_OBJECTS = (
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
    STG_SENTIMENT,
    DIM_ASSET,
    FACT_MARKET_DAILY,
    MART_VOLATILITY,
)


@dataclass(frozen=True)
class Lake:
    """Tables stored as ``<root>/<layer>/<name>``."""

    spark: SparkSession
    root: str
    _registered: dict[str, Callable[[], DataFrame]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def with_settings(self, settings: Mapping[str, str]) -> Lake:
        """Return a copy of this lake whose Spark session has ``settings`` applied."""
        return replace(self, spark=with_settings(self.spark, settings))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, spec: TableSpec) -> Table | AppendOnlyTable:
        table_cls = AppendOnlyTable if spec.append_only else Table
        return table_cls(
            self.spark,
            self.path(spec.layer, spec.name),
            spec,
            lambda: self._renew_views(spec.name),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a table or view."""
        return _VIEWS[spec.name](self) if is_view(spec) else self.table(spec).read()

    def publish(self, layer: str, name: str, df: DataFrame) -> WriteResult:
        """Overwrite a table that has no declared schema, such as a report, with ``df``."""
        return self.table(TableSpec(layer, name, df.schema)).replace(df)

    def new_folder(self, area: str, name: str) -> str:
        """Return a unique path for non-table files, such as exports and models. Names sort by creation time."""
        return (
            f"{self.path(area, name)}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def staged_prices(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the price staging view used by the curated models, optionally limited to an inclusive date range."""
        return staging.price_view(self.table(STG_PRICES).between(start_date, end_date))

    def staged_sentiment(self) -> DataFrame:
        """Return the sentiment staging view used by the curated models."""
        return staging.sentiment_view(self.read(STG_SENTIMENT))

    def objects(self) -> list[TableSpec]:
        """List every table and view in storage, with its last committed schema."""
        files = Files(self.spark, self.root)
        states = {
            (layer, name): read_latest_state(files, self.path(layer, name))
            for layer in LAYERS
            for name in files.names_in(f"{self.root}/{layer}")
        }
        return [
            TableSpec(
                layer,
                name,
                StructType.fromJson(state.schema),
                append_only=state.append_only,
            )
            for (layer, name), state in states.items()
            if state.version
        ]

    def register_views(self) -> None:
        """Register every object and both staging views as temp views. Writes through this instance refresh them."""
        self._registered.update(
            {spec.name: partial(self.read, spec) for spec in self.objects()}
        )
        self._registered.update(
            stg_market_prices=self.staged_prices,
            stg_market_sentiment=self.staged_sentiment,
        )
        for name, read in self._registered.items():
            read().createOrReplaceTempView(name)

    def _renew_views(self, changed_table: str) -> None:
        for name in self._registered.keys() & {
            changed_table,
            _DEPENDENT_VIEW_BY_TABLE.get(changed_table),
        }:
            self._registered[name]().createOrReplaceTempView(name)


def _build_mart_view(lake: Lake) -> DataFrame:
    fact = curated.repartition_fact_by_asset(
        lake.table(FACT_MARKET_DAILY).read(bookkeeping=True)
    )
    return curated.mart_view(fact, lake.read(DIM_ASSET))


# Views are listed in their layer like tables but are not materialized: each read recomputes them from current tables.
_VIEWS: dict[str, Callable[[Lake], DataFrame]] = {
    MART_VOLATILITY.name: _build_mart_view
}
_DEPENDENT_VIEW_BY_TABLE = {
    STG_PRICES.name: "stg_market_prices",
    STG_SENTIMENT.name: "stg_market_sentiment",
    DIM_ASSET.name: MART_VOLATILITY.name,
    FACT_MARKET_DAILY.name: MART_VOLATILITY.name,
}


def is_view(spec: TableSpec) -> bool:
    return spec.name in _VIEWS
