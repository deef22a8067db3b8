"""The curated models: asset dimension, daily fact, wide fact and volatility mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.market import intraday_range, log_return, simple_return
from tidemark.functions.times import within_dates
from tidemark.operators import features
from tidemark.operators.dedup import deduplicate_by_key


def label_spans(prices: DataFrame) -> DataFrame:
    """Return the first and last date of each id, symbol and name combination. A renamed asset has multiple rows."""
    return prices.groupBy("asset_id", "symbol", "name").agg(
        F.min("date").alias("first_seen_date"), F.max("date").alias("last_seen_date")
    )


def current_assets(spans: DataFrame) -> DataFrame:
    """Deduplicate ``label_spans`` to one row per asset, with its latest labels and its full date range."""
    first_seen = F.min("first_seen_date").alias("first_seen_date")
    latest = deduplicate_by_key(
        spans, ["asset_id"], ["last_seen_date", "symbol", "name"], first_seen
    )
    return latest.select(schemas.DIM_ASSET.names)


def span_endpoints(assets: DataFrame) -> DataFrame:
    """Explode each dimension row into labelled rows for its first and last date, from which it can be rebuilt."""
    endpoint_date = F.explode(F.array("first_seen_date", "last_seen_date")).alias(
        "date"
    )
    return assets.select("asset_id", "symbol", "name", endpoint_date)


def label_history(prices: DataFrame) -> DataFrame:
    """Build non-overlapping SCD Type 2 versions of each asset's symbol and name. ``valid_to`` is exclusive."""
    return (
        features.with_run_number(prices, "symbol", "name")
        .groupBy("asset_id", F.col("run").alias("version"), "symbol", "name")
        .agg(F.min("date").alias("valid_from"), F.count("*").alias("staged_days"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(features.asset_window("valid_from"))
        )
        .select(
            "asset_id",
            "version",
            "symbol",
            "name",
            "valid_from",
            "valid_to",
            "staged_days",
        )
    )


def with_daily_metrics(
    prices: DataFrame, sentiment: DataFrame, previous_close: Column | None = None
) -> DataFrame:
    """Add the returns, the intraday range and the day's sentiment to staged prices."""
    metrics = features.with_returns(prices, previous_close).withColumn(
        "high_low_range", intraday_range(F.col("high"), F.col("low"), F.col("close"))
    )
    return features.with_sentiment(metrics, sentiment)


def daily_fact(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Build the narrow daily fact, including the ``previous_close`` used to compute its returns."""
    return with_daily_metrics(prices, sentiment).select(
        *schemas.DAILY_FACT.names, "previous_close"
    )


def wide_fact(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Build the daily fact extended with rolling volatility, drawdown and regime."""
    return features.with_rolling_risk(with_daily_metrics(prices, sentiment)).select(
        schemas.WIDE_FACT.names
    )


def join_mart_labels(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join asset labels to the wide fact and select the mart columns.

    The dimension is deduplicated to one row per asset to prevent join fan-out.
    """
    labels = current_assets(dimension).select("asset_id", "symbol", "name")
    return fact.join(labels, "asset_id", "left").select(schemas.MART.names)


def repartition_fact_by_asset(fact: DataFrame) -> DataFrame:
    """Repartition the output of ``daily_fact`` by asset.

    Returns compress poorly, whereas ``previous_close`` just repeats the previous row's close. To reduce shuffle size,
    returns are nulled out wherever ``previous_close`` is available and recomputed after the shuffle.
    """
    close = F.col("close")
    previous_close = F.col("previous_close")
    returns = {
        "return_1d": simple_return(close, previous_close),
        "log_return_1d": log_return(close, previous_close),
    }
    compact_fact = fact.withColumns(
        {name: F.when(previous_close.isNull(), F.col(name)) for name in returns}
    )
    return compact_fact.repartition("asset_id").withColumns(
        {name: F.coalesce(name, returns[name]) for name in returns}
    )


def mart_view(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the volatility mart from stored fact and dimension tables.

    Labels are joined after the window functions, so they cannot affect the rolling metrics.
    """
    return join_mart_labels(features.with_rolling_risk(fact), dimension)


def with_batch_ids(mart: DataFrame, prices: DataFrame) -> DataFrame:
    """Join mart rows to the ``_batch_id`` of the matching staged ``prices`` row.

    The ids are collected into one map per asset, bounded by the number of dates, so the join reuses the partitioning
    from the mart's window functions and avoids reshuffling the mart.
    """
    batch_id_by_date = F.map_from_entries(F.collect_list(F.struct("date", "_batch_id")))
    batches = (
        prices.filter(F.isnotnull("date"))
        .groupBy("asset_id")
        .agg(batch_id_by_date.alias("batches"))
    )
    matched = mart.join(batches, "asset_id").filter(
        F.map_contains_key("batches", F.col("date"))
    )
    return matched.select(
        *mart.columns, F.element_at("batches", F.col("date")).alias("_batch_id")
    )


def with_current_labels(prices: DataFrame) -> DataFrame:
    """Apply each asset's latest labels to all its rows. This reuses the feature windows' sort and avoids a join."""
    return prices.withColumns(
        {
            name: F.last(name).over(features.full_history_window())
            for name in ("symbol", "name")
        }
    )


def volatility_mart(
    prices: DataFrame,
    sentiment: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Build the same rows as ``mart_view`` directly from the staged tables, optionally limited to a date range."""
    risk = features.with_risk(
        features.prune_for_date_range(with_current_labels(prices), start_date, end_date)
    )
    return features.with_sentiment(
        risk.filter(within_dates(start_date, end_date)), sentiment
    ).select(schemas.MART.names)
