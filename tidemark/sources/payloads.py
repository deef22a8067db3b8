"""Validate landed API responses and flatten them into rows.

Parsing is a projection, so it needs no shuffle and a malformed response never fails a job. Every ``parse_*`` function
returns one row per response and adds the parsed ``content`` and a rejection ``reason``, which is null for a valid
response.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_text, times
from tidemark.functions.market import is_finite

HTTP_OK = 200

# The parallel arrays in a price response, each made of [epoch milliseconds, value] pairs.
PRICE_LISTS = ("prices", "total_volumes", "market_caps")
SENTIMENT_LIST = "data"
_SENTIMENT_ENTRY = "struct<timestamp string, value string, value_classification string>"
_LABELS = ("symbol", "name")


def _parse_responses(
    payloads: DataFrame, field_ddls: Sequence[str], is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Parse and validate response bodies. Only invalid ones are parsed again, to determine the rejection reason."""
    status = F.col("http_status")
    parsed = F.col("content")
    reason = (
        F.when(status.isNull(), "NO_RESPONSE")
        .when(status != HTTP_OK, "HTTP_ERROR")
        .when(json_text.fits(parsed) & is_valid(json_text.fields(parsed)), None)
        .when(json_text.is_one_object(F.col("body")), "BAD_SHAPE")
        .otherwise("NOT_JSON_OBJECT")
    )
    return (
        payloads.withColumn("content", json_text.parse(F.col("body"), *field_ddls))
        .withColumn("reason", reason)
        .withColumn("content", F.when(F.isnull("reason"), json_text.fields(parsed)))
    )


def _get_request_columns(responses: DataFrame) -> list[str]:
    return [
        name for name in responses.columns if name not in ("body", "content", "reason")
    ]


def _is_valid_point(pair: Column) -> Column:
    millis, value = F.get(pair, 0), F.get(pair, 1)
    is_valid_timestamp = (
        (millis >= 0)
        & (millis < times.CALENDAR_END_SECONDS * 1000)
        & (millis == F.rint(millis))
    )
    return (
        (F.size(pair) == 2) & is_valid_timestamp & (is_finite(value) | value.isNull())
    )


def parse_price_responses(payloads: DataFrame) -> DataFrame:
    """Parse price responses. Each of the three arrays must be absent, null or contain only valid points."""

    def all_points_valid(content: Column) -> Column:
        return F.forall(
            F.flatten(
                F.array_compact(F.array(*[content[name] for name in PRICE_LISTS]))
            ),
            _is_valid_point,
        )

    return _parse_responses(
        payloads,
        [f"{name} array<array<double>>" for name in PRICE_LISTS],
        all_points_valid,
    )


def explode_price_points(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per price, with the volume and market cap at the same index, if any."""
    point_at = times.from_epoch_millis(F.col("pair")[0])
    return responses.select(
        "*", F.posexplode("content.prices").alias("point_no", "pair")
    ).select(
        *_get_request_columns(responses),
        "point_no",
        point_at.alias("point_at"),
        point_at.cast("date").alias("date"),
        F.col("pair")[1].alias("close"),
        F.get("content.total_volumes", "point_no")[1].alias("volume"),
        F.get("content.market_caps", "point_no")[1].alias("market_cap"),
    )


def extract_asset_labels(meta_payloads: DataFrame) -> DataFrame:
    """Extract ``symbol`` and ``name`` per ``fetch_id``. Missing or non-string values become null."""
    parsed = F.col("parsed")
    content = F.when(json_text.fits(parsed), json_text.fields(parsed))
    return (
        meta_payloads.filter(F.col("http_status") == HTTP_OK)
        .withColumn(
            "parsed",
            json_text.parse(F.col("body"), *[f"{name} variant" for name in _LABELS]),
        )
        .select(
            "fetch_id",
            *[json_text.string_or_null(content[name]).alias(name) for name in _LABELS],
        )
    )


def parse_sentiment_responses(payloads: DataFrame) -> DataFrame:
    """Parse sentiment responses. A response is valid if its ``data`` field is an array of objects."""
    return _parse_responses(
        payloads,
        [f"{SENTIMENT_LIST} array<{_SENTIMENT_ENTRY}>"],
        lambda content: F.forall(content[SENTIMENT_LIST], F.isnotnull),
    )


def explode_sentiment_entries(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per entry. Unparseable timestamps and values are kept as nulls."""
    entry = F.col("entry")
    return responses.select(
        "*", F.posexplode(f"content.{SENTIMENT_LIST}").alias("point_no", "entry")
    ).select(
        *_get_request_columns(responses),
        "point_no",
        times.date_from_epoch_seconds(
            json_text.parse_integer(entry["timestamp"], "bigint")
        ).alias("date"),
        json_text.parse_integer(entry["value"], "int").alias("value"),
        entry["value_classification"].alias("classification"),
    )
