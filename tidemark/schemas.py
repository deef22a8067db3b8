"""Explicit schemas for the inputs and each layer's tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def build_schema(*base_schemas: StructType, **columns: str) -> StructType:
    """Concatenate ``base_schemas`` and ``columns`` (name=type). Unlike DDL parsing, this needs no active session."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, _TYPES[dtype]) for name, dtype in columns.items()]
    )


_ASSET = build_schema(asset_id="string", symbol="string", name="string")
_DAY = build_schema(date="date")
_AMOUNTS = build_schema(
    open="double",
    high="double",
    low="double",
    close="double",
    volume="double",
    market_cap="double",
)
_LINEAGE = build_schema(
    _ingested_at="timestamp_ntz", _source="string", _batch_id="string"
)
_REQUEST = build_schema(fetch_id="bigint", batch_id="string", job_name="string")
_RESPONSE = build_schema(http_status="int", body="string")

ASSET_DAY_KEY = ("asset_id", "date")
AMOUNT_COLUMNS = tuple(_AMOUNTS.names)

PRICE_PAYLOADS = build_schema(
    _REQUEST, build_schema(asset_id="string", fetched_at="timestamp_ntz"), _RESPONSE
)
SENTIMENT_PAYLOADS = build_schema(
    _REQUEST, build_schema(fetched_at="timestamp_ntz"), _RESPONSE
)
ASSET_META_PAYLOADS = build_schema(build_schema(fetch_id="bigint"), _RESPONSE)
TRACKED_ASSETS = build_schema(asset_id="string", job_name="string")
CSV_LINES = build_schema(line_id="bigint", file_name="string", line="string")
TRADE_TICKS = build_schema(
    trade_id="bigint",
    asset_id="string",
    venue="string",
    traded_at="timestamp_ntz",
    price="double",
    quantity="double",
    side="string",
    received_at="timestamp_ntz",
)

RAW_PRICES = build_schema(_ASSET, _DAY, _AMOUNTS, _LINEAGE)
RAW_SENTIMENT = build_schema(
    build_schema(_DAY, value="int", classification="string"), _LINEAGE
)

STAGED_PRICES = build_schema(_ASSET, _DAY, _AMOUNTS, _batch_id="string")
STAGED_SENTIMENT = build_schema(
    _DAY, fear_greed_value="int", classification="string", _batch_id="string"
)

ROLLING_RISK = build_schema(
    volatility_7d="double",
    volatility_30d="double",
    max_drawdown_30d="double",
    volatility_regime="string",
)
DIM_ASSET = build_schema(_ASSET, first_seen_date="date", last_seen_date="date")
DAILY_FACT = build_schema(
    build_schema(asset_id="string"),
    _DAY,
    _AMOUNTS,
    return_1d="double",
    log_return_1d="double",
    high_low_range="double",
    fear_greed="int",
)
WIDE_FACT = build_schema(DAILY_FACT, ROLLING_RISK)
MART = build_schema(
    build_schema(_ASSET, _DAY, close="double", return_1d="double", fear_greed="int"),
    ROLLING_RISK,
)
