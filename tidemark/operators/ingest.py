"""Convert parsed API responses to RAW rows with lineage columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.text import title_case
from tidemark.operators.skew import with_group_totals
from tidemark.sources import payloads

# Values of the RAW _source column for each feed.
PRICE_SOURCE = "chart_api"
SENTIMENT_SOURCE = "mood_api"


@dataclass(frozen=True)
class PriceJob:
    """Price load settings: which landed responses to read, the lookback, and fallbacks for missing asset metadata."""

    name: str
    lookback_days: int
    fallback_symbol: Callable[[Column], Column] = lambda asset_id: asset_id
    fallback_name: Callable[[Column], Column] = lambda asset_id: asset_id


DAILY = PriceJob("daily", lookback_days=2)
BACKFILL = PriceJob(
    "manual",
    lookback_days=365,
    fallback_symbol=lambda asset_id: F.substring(asset_id, 1, 5),
    fallback_name=title_case,
)


def _lineage_columns(source: str) -> dict[str, Column]:
    return {
        "_ingested_at": F.col("fetched_at"),
        "_source": F.lit(source),
        "_batch_id": F.col("batch_id"),
    }


def filter_tracked_assets(
    responses_df: DataFrame, tracked_assets_df: DataFrame, job: PriceJob
) -> DataFrame:
    """Keep the responses for assets tracked by ``job``.

    The asset list grows with the market, so Spark is left to choose the join strategy based on its size.
    """
    return responses_df.join(
        tracked_assets_df.filter(F.col("job_name") == job.name).distinct(),
        "asset_id",
        "left_semi",
    )


def raw_price_rows(
    responses_df: DataFrame, meta_payloads_df: DataFrame, job: PriceJob
) -> DataFrame:
    """Build RAW rows, with ``fetch_id`` and ``point_no``, for the price points within the job's lookback.

    The feed provides one price per point, so open, high and low are set to the close. No cleaning is applied.
    """
    asset_id = F.col("asset_id")
    close = F.col("close")
    labelled_df = responses_df.join(
        payloads.extract_asset_labels(meta_payloads_df), "fetch_id", "left"
    ).withColumns(
        {
            "symbol": F.upper(F.coalesce("symbol", job.fallback_symbol(asset_id))),
            "name": F.coalesce("name", job.fallback_name(asset_id)),
        }
    )
    return (
        payloads.explode_price_points(labelled_df)
        .filter(
            F.datediff(F.col("fetched_at").cast("date"), "date") <= job.lookback_days
        )
        .withColumns(
            {
                "open": close,
                "high": close,
                "low": close,
                **_lineage_columns(PRICE_SOURCE),
            }
        )
        .select("fetch_id", "point_no", *schemas.RAW_PRICES.names)
    )


def raw_sentiment_rows(responses_df: DataFrame) -> DataFrame:
    """Build RAW rows, with ``fetch_id`` and ``point_no``, for every entry in the usable responses."""
    entries_df = payloads.explode_sentiment_entries(responses_df).withColumns(
        _lineage_columns(SENTIMENT_SOURCE)
    )
    return entries_df.select("fetch_id", "point_no", *schemas.RAW_SENTIMENT.names)


def with_recovered_flag(responses_df: DataFrame) -> DataFrame:
    """Add ``recovered``: whether any response for the same batch and asset was usable."""
    return with_group_totals(
        responses_df,
        ["batch_id", "asset_id"],
        "fetch_id",
        recovered=(F.max, F.isnull("reason")),
    )
