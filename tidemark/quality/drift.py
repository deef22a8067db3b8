"""Detect schema drift in landed API responses before it breaks a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_text
from tidemark.operators.frames import prepend_literals
from tidemark.sources import payloads


def _extract_field_types(
    responses: DataFrame, expected_fields: Sequence[str]
) -> DataFrame:
    """Return one row per response and present or expected field, with the JSON type of the field's last value."""
    placeholders = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit("absent").alias("json_type"))
            for name in expected_fields
        ]
    )
    indexed_fields = F.transform(
        F.concat(placeholders, json_text.members(F.col("body"))),
        lambda field, index: F.struct(
            field["name"].alias("name"), index, field["json_type"].alias("json_type")
        ),
    )
    fields = F.col("fields")
    deduped_fields = F.filter(
        fields,
        lambda field, index: ~field["name"].eqNullSafe(
            F.get(fields, index + 1)["name"]
        ),
    )
    return (
        responses.filter(F.col("http_status") == payloads.HTTP_OK)
        .select(
            F.col("fetched_at").cast("date").alias("fetch_date"),
            F.sort_array(indexed_fields).alias("fields"),
        )
        .select(
            "fetch_date",
            F.inline(deduped_fields).alias("field_name", "order", "json_type"),
        )
        .withColumn("expected", F.col("field_name").isin(*expected_fields))
    )


def schema_drift(price_payloads: DataFrame, sentiment_payloads: DataFrame) -> DataFrame:
    """Count responses by feed, fetch date, top-level field and JSON type.

    An expected field is OK if it is an array, and DRIFT if it is missing or has another type. Other fields are EXTRA.
    """
    fields = prepend_literals(
        _extract_field_types(price_payloads, payloads.PRICE_LISTS), feed="prices"
    ).unionByName(
        prepend_literals(
            _extract_field_types(sentiment_payloads, [payloads.SENTIMENT_LIST]),
            feed="sentiment",
        )
    )
    drift_status = (
        F.when(~F.col("expected"), "EXTRA")
        .when(F.col("json_type") == "array", "OK")
        .otherwise("DRIFT")
    )
    return (
        fields.groupBy("feed", "fetch_date", "field_name", "json_type", "expected")
        .agg(F.count("*").alias("responses"))
        .withColumn("verdict", drift_status)
        .drop("expected")
    )
