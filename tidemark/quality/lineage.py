"""Audit the lineage of price records from RAW to staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.market import simple_return
from tidemark.operators import deliveries, staging
from tidemark.operators.dedup import deduplicate_by_key
from tidemark.operators.ranking import exact_medians, with_chunked_window
from tidemark.operators.skew import salted_join, with_group_totals
from tidemark.schemas import ASSET_DAY_KEY

KEPT, SUPERSEDED = "KEPT", "SUPERSEDED"


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the original RAW rows that staging rejects, with a ``reason`` column."""
    return raw_df.withColumn("reason", staging.rejection_reason()).filter(
        F.isnotnull("reason")
    )


def count_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count rows by ingest date and outcome: kept, superseded, or the rejection reason.

    To avoid ranking rows within each key, all valid rows are first counted as superseded. One count per key is then
    moved from superseded to kept, which only requires the key's latest ingestion timestamp.
    """
    outcome = F.coalesce(staging.rejection_reason(), F.lit(SUPERSEDED)).alias("outcome")
    initial_outcomes = raw_df.select(
        deliveries.ingest_date(), outcome, F.lit(1).alias("change")
    )
    latest_df = (
        staging.filter_valid_prices(raw_df)
        .groupBy(*ASSET_DAY_KEY)
        .agg(F.max("_ingested_at").alias("_ingested_at"))
    )
    adjustments = F.create_map(F.lit(KEPT), F.lit(1), F.lit(SUPERSEDED), F.lit(-1))
    return (
        initial_outcomes.union(
            latest_df.select(deliveries.ingest_date(), F.explode(adjustments))
        )
        .groupBy("ingest_date", "outcome")
        .agg(F.sum("change").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def summarize_batches(raw_df: DataFrame) -> DataFrame:
    """Return summary statistics for each batch, including how many of its rows remain after staging."""
    is_valid = staging.is_valid_price()
    valid_date = F.when(is_valid, F.col("date"))
    batch_stats = (
        staging.normalize_prices(raw_df)
        .groupBy("_batch_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            F.count_distinct(F.when(is_valid, F.col("asset_id"))).alias("assets"),
            F.min(valid_date).alias("min_date"),
            F.max(valid_date).alias("max_date"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    staged_counts = (
        staging.stage_prices(raw_df, through="_batch_id")
        .groupBy(F.col("_batch_id").alias("winner"))
        .count()
    )
    return batch_stats.join(
        staged_counts, F.col("_batch_id").eqNullSafe(F.col("winner")), "left"
    ).select(*batch_stats.columns, F.zeroifnull("count").alias("staged_rows"))


def find_revisions(raw_df: DataFrame) -> DataFrame:
    """Return asset-days whose valid records have different closes, with the relative change from first to last."""
    sort_key = F.struct(*staging.price_precedence(through="close"))
    return (
        staging.filter_valid_prices(raw_df)
        .groupBy(*ASSET_DAY_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("close").alias("distinct_closes"),
            F.min(sort_key)["close"].alias("first_close"),
            F.max(sort_key)["close"].alias("final_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("distinct_closes") > 1)
        .withColumn(
            "revision", simple_return(F.col("final_close"), F.col("first_close"))
        )
    )


def batch_shifts(
    raw_df: DataFrame,
    tolerance: float = 0.02,
    min_days: int = 10,
    min_share: float = 0.8,
) -> DataFrame:
    """Compare each batch's restated closes with the first close ingested for the same asset-day.

    Normal revisions are small and go in both directions. A batch in the wrong currency or unit shifts nearly all of
    its closes in the same direction and is flagged as ``suspect``, making it a candidate for rollback.
    """
    sort_key = F.struct(*staging.price_precedence(through="close"))
    batch_prices = (
        staging.filter_valid_prices(raw_df)
        .groupBy(*ASSET_DAY_KEY, "_batch_id")
        .agg(F.min(sort_key).alias("own"))
    )
    ratio = F.col("own.close") / F.col("original.close")
    shifted_count = F.greatest(
        F.count_if(ratio > 1 + tolerance), F.count_if(ratio < 1 - tolerance)
    )
    return (
        with_group_totals(
            batch_prices, ASSET_DAY_KEY, "_batch_id", original=(F.min, "own")
        )
        .filter(F.col("own") != F.col("original"))
        .groupBy("_batch_id")
        .agg(
            F.count("*").alias("restated_days"),
            F.exp(F.avg(F.log(ratio))).alias("mean_ratio"),
            (shifted_count / F.count("*")).alias("shifted_share"),
        )
        .withColumn(
            "suspect",
            (F.col("restated_days") >= min_days)
            & (F.col("shifted_share") >= min_share),
        )
    )


def restatement_ratios(raw_df: DataFrame) -> DataFrame:
    """Return the ``ratio`` of each batch's close to that of the batch it superseded, per asset-day."""
    traceable_df = staging.filter_valid_prices(raw_df).filter(
        F.isnotnull("_batch_id") & F.isnotnull("_ingested_at")
    )
    batch_prices = deduplicate_by_key(
        traceable_df, [*ASSET_DAY_KEY, "_batch_id"], ["_ingested_at", "close"]
    )

    def compute_ratio(window: WindowSpec) -> dict[str, Column]:
        return {"ratio": F.col("close") / F.lag("close").over(window)}

    ratios = with_chunked_window(
        batch_prices,
        ASSET_DAY_KEY,
        staging.price_precedence(through="_batch_id"),
        1,
        compute_ratio,
    )
    return ratios.filter(F.isnotnull("ratio")).select(
        "_batch_id", *ASSET_DAY_KEY, "ratio"
    )


def classify_batches(
    ratios: DataFrame,
    min_ratios: int = 10,
    expected_range: tuple[float, float] = (0.95, 1.05),
    tolerance: float = 0.01,
    min_share: float = 0.8,
) -> DataFrame:
    """Aggregate ``restatement_ratios`` by batch into a count (``ratios``), a median (``shift``) and a ``faulty`` flag.

    A batch is faulty if it has at least ``min_ratios`` ratios, their median is outside ``expected_range``, and at
    least ``min_share`` of them are within a relative ``tolerance`` of the median.
    """
    medians = exact_medians(ratios, "_batch_id", "ratio").toDF(
        "_batch_id", "ratios", "shift"
    )
    near_median_share = F.count_if(
        F.abs(F.col("ratio") - F.col("shift")) <= tolerance * F.col("shift")
    ) / F.count("*")
    joined_df = salted_join(ratios, medians, ["_batch_id"], ASSET_DAY_KEY)
    batch_stats = joined_df.groupBy(*medians.columns).agg(
        near_median_share.alias("alike_share")
    )
    is_faulty = (
        (F.col("ratios") >= min_ratios)
        & ~F.col("shift").between(*expected_range)
        & (F.col("alike_share") >= min_share)
    )
    return batch_stats.withColumn("faulty", is_faulty)


def staging_differences(cleaned_df: DataFrame, manual_df: DataFrame) -> DataFrame:
    """Reconcile the two staging outputs, returning keys that are missing from either or have different closes."""
    cleaned_close = F.col("cleaned_close")
    manual_close = F.col("manual_close")
    difference = (
        F.when(manual_close.isNull(), "ONLY_CLEANED")
        .when(cleaned_close.isNull(), "ONLY_MANUAL")
        .when(cleaned_close != manual_close, "CLOSE_DIFFERS")
    )
    return (
        cleaned_df.select(*ASSET_DAY_KEY, F.col("close").alias("cleaned_close"))
        .join(
            manual_df.select(*ASSET_DAY_KEY, F.col("close").alias("manual_close")),
            list(ASSET_DAY_KEY),
            "full",
        )
        .select(
            *ASSET_DAY_KEY, difference.alias("difference"), cleaned_close, manual_close
        )
        .filter(F.isnotnull("difference"))
    )
