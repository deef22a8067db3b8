"""Validate and deduplicate RAW records into one price row per asset and day, and one sentiment value per day.

Staging also bounds the size of every downstream per-asset window: however many duplicates arrive, each asset has at
most one staged row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.market import SENTIMENT_RANGE, finite_or_null, is_positive
from tidemark.functions.text import asset_key
from tidemark.operators.dedup import deduplicate_by_key
from tidemark.operators.frames import union_all
from tidemark.schemas import AMOUNT_COLUMNS, ASSET_DAY_KEY

# The latest record takes precedence. The other columns break ties, so results never depend on row order or reruns.
PRICE_PRECEDENCE = (
    "_ingested_at",
    "_batch_id",
    "close",
    "volume",
    "market_cap",
    "open",
    "high",
    "low",
    "symbol",
    "name",
)
SENTIMENT_PRECEDENCE = (
    "_ingested_at",
    "_batch_id",
    "fear_greed_value",
    "classification",
)


def price_precedence(through: str) -> tuple[str, ...]:
    """Return the precedence columns up to and including ``through``.

    Later columns only break ties between rows that agree on these. A caller that needs just the close therefore gets
    the same value without reading and shuffling the other seven.
    """
    return PRICE_PRECEDENCE[: PRICE_PRECEDENCE.index(through) + 1]


def _cast_prices(raw: DataFrame) -> DataFrame:
    """Cast dates and amounts, which may arrive as strings. Unparseable values become null."""
    actual_types = dict(raw.dtypes)
    expected_types = {"date": "date", **dict.fromkeys(AMOUNT_COLUMNS, "double")}
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    return raw.withColumns(casts) if casts else raw


def _finite_amounts() -> dict[str, Column]:
    return {name: finite_or_null(F.col(name)) for name in AMOUNT_COLUMNS}


def normalize_prices(raw: DataFrame) -> DataFrame:
    """Normalize ids, symbols and names, and replace NaN and infinite amounts with null. No rows are dropped."""
    labels = {
        "asset_id": asset_key(F.col("asset_id")),
        "symbol": F.upper(F.trim("symbol")),
        "name": F.trim("name"),
    }
    return _cast_prices(raw).withColumns(labels | _finite_amounts())


def is_valid_price() -> Column:
    """Check that a record has an asset id, a date and a finite, positive close."""
    return (
        F.col("asset_id").isNotNull()
        & F.col("date").isNotNull()
        & is_positive(F.col("close"))
    )


def rejection_reason() -> Column:
    """Return the first ``is_valid_price`` rule that a record fails, or null if it is valid."""
    return (
        F.when(F.col("asset_id").isNull(), "NULL_ASSET_ID")
        .when(F.col("date").isNull(), "NULL_DATE")
        .when(finite_or_null(F.col("close")).isNull(), "NULL_CLOSE")
        .when(F.col("close") <= 0, "NON_POSITIVE_CLOSE")
    )


def filter_valid_prices(raw: DataFrame) -> DataFrame:
    """Return the valid records, normalized. The filter runs first to allow predicate pushdown."""
    return normalize_prices(_cast_prices(raw).filter(is_valid_price()))


def prepare_candidates(raw: DataFrame) -> DataFrame:
    """Convert the valid records to staged rows, ready for deduplication."""
    return filter_valid_prices(raw).withColumn(
        "_first_ingested_at", F.col("_ingested_at")
    )


def deduplicate_prices(
    staged_df: DataFrame, precedence: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the highest-precedence row per asset and day, with the key's earliest ingestion timestamp.

    The output can be deduplicated again with new candidates, in any order and any number of times, with the same result.
    """
    # A null timestamp counts as the earliest.
    first_ingested_at = F.when(
        F.every(F.isnotnull("_first_ingested_at")), F.min("_first_ingested_at")
    )
    return deduplicate_by_key(
        staged_df,
        ASSET_DAY_KEY,
        precedence,
        first_ingested_at.alias("_first_ingested_at"),
        *aggregates,
    )


def merge_candidates(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge candidates with existing rows, keeping the highest-precedence row per key and adding a ``changed`` flag.

    Unchanged rows keep their ``_processed_at``.
    """
    row_state = F.struct(*PRICE_PRECEDENCE, "_first_ingested_at")
    baseline_df = existing_df.withColumn(
        "was", F.struct(row_state.alias("standing"), "_processed_at")
    )
    merged_df = deduplicate_prices(
        union_all([baseline_df, candidates_df]),
        [*PRICE_PRECEDENCE, "_processed_at"],
        F.max("was").alias("was"),
    )
    is_changed = ~row_state.eqNullSafe(F.col("was.standing"))
    processed_at = F.when(is_changed, F.col("_processed_at")).otherwise(
        F.col("was._processed_at")
    )
    return merged_df.withColumns(
        {"changed": is_changed, "_processed_at": processed_at}
    ).select(*candidates_df.columns, "changed")


def stage_prices(raw: DataFrame, through: str = PRICE_PRECEDENCE[-1]) -> DataFrame:
    """Return the latest valid record per asset and day, with the columns of ``price_precedence(through)``.

    A newer invalid record never supersedes an older valid one.
    """
    return deduplicate_prices(prepare_candidates(raw), price_precedence(through))


def stage_prices_as_delivered(
    raw: DataFrame, through: str = PRICE_PRECEDENCE[-1]
) -> DataFrame:
    """Return the latest record per exact id and date, without validation or text normalization. Null keys are kept."""
    prices_df = _cast_prices(raw).withColumns(
        {**_finite_amounts(), "_first_ingested_at": F.col("_ingested_at")}
    )
    return deduplicate_prices(prices_df, price_precedence(through))


def nullify_invalid_closes(staged_df: DataFrame) -> DataFrame:
    """Filter out the rows with a null or non-positive close that unvalidated staging retains."""
    return staged_df.filter(F.col("close") > 0)


def price_view(staged_df: DataFrame) -> DataFrame:
    """Return the rows with a positive close, in the fixed schema that downstream models rely on."""
    return nullify_invalid_closes(staged_df).select(schemas.STAGED_PRICES.names)


def _cast_sentiment(raw: DataFrame) -> DataFrame:
    value = F.col("value").try_cast("double").try_cast("int")
    return raw.withColumns(
        {"date": F.col("date").try_cast("date"), "fear_greed_value": value}
    ).drop("value")


def filter_valid_sentiment(raw: DataFrame) -> DataFrame:
    """Keep the records that have a date and a value within the index's range, and trim their labels."""
    is_valid = F.col("date").isNotNull() & F.col("fear_greed_value").between(
        *SENTIMENT_RANGE
    )
    return (
        _cast_sentiment(raw)
        .filter(is_valid)
        .withColumn("classification", F.trim("classification"))
    )


def stage_sentiment(raw: DataFrame) -> DataFrame:
    """Return the latest valid sentiment record per day."""
    return sentiment_view(
        deduplicate_by_key(filter_valid_sentiment(raw), ["date"], SENTIMENT_PRECEDENCE)
    )


def stage_sentiment_as_delivered(raw: DataFrame) -> DataFrame:
    """Return the latest sentiment record per day, without validation or label trimming."""
    return sentiment_view(
        deduplicate_by_key(_cast_sentiment(raw), ["date"], SENTIMENT_PRECEDENCE)
    )


def sentiment_view(staged_df: DataFrame) -> DataFrame:
    """Select the fixed sentiment schema that downstream models rely on."""
    return staged_df.select(schemas.STAGED_SENTIMENT.names)
