"""Change detection for incremental loads and batch rollbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import features, sieve, staging
from tidemark.operators.frames import union_all
from tidemark.schemas import ASSET_DAY_KEY

RESTORED, REMOVED = "RESTORED", "REMOVED"


def find_revised_sentiment_dates(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the dates whose staged sentiment was added, removed or changed between two snapshots."""
    old_values_df = old_df.select("date", F.col("fear_greed_value").alias("was"))
    return (
        old_values_df.join(new_df, "date", "full")
        .filter(~F.col("was").eqNullSafe(F.col("fear_greed_value")))
        .select("date")
    )


def find_stale_sentiment_dates(
    fact_df: DataFrame, sentiment_df: DataFrame
) -> DataFrame:
    """Return the dates on which any fact row's sentiment differs from the staged value."""
    joined_df = features.with_sentiment(
        fact_df.select("date", F.col("fear_greed").alias("was")).distinct(),
        sentiment_df,
    )
    return (
        joined_df.filter(~F.col("was").eqNullSafe(F.col("fear_greed")))
        .select("date")
        .distinct()
    )


def _find_changed_weeks(prices_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the first and last key of each asset-week whose 128-bit checksum differs between the inputs.

    Keys are unique on each side, so matching rows cancel out in the XOR.
    """
    combined_df = union_all(
        df.select(*ASSET_DAY_KEY, *schemas.AMOUNT_COLUMNS)
        for df in (prices_df, fact_df)
    )
    # xxhash64 skips nulls, so include a null flag for each amount.
    hash_cols = [
        "date",
        *schemas.AMOUNT_COLUMNS,
        *map(F.isnull, schemas.AMOUNT_COLUMNS),
    ]
    checksum_low, checksum_high = (
        F.bit_xor(F.xxhash64(F.lit(seed), *hash_cols)) for seed in range(2)
    )
    weeks_df = combined_df.groupBy("asset_id", F.trunc("date", "week")).agg(
        F.array(F.min("date"), F.max("date")).alias("ends"),
        ((checksum_low != 0) | (checksum_high != 0)).alias("differs"),
    )
    return weeks_df.filter("differs").select(
        "asset_id", F.explode("ends").alias("date")
    )


def find_changed_keys(prices_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the keys that exist only in the staged prices or only in the fact table, or whose amounts differ."""
    weeks_df = _find_changed_weeks(prices_df, fact_df)
    amounts = F.struct(*schemas.AMOUNT_COLUMNS).alias("amounts")
    source_df, target_df = (
        sieve.filter_within_key_range(df, weeks_df).select(*ASSET_DAY_KEY, amounts)
        for df in (prices_df, fact_df)
    )
    joined_df = source_df.join(
        target_df.withColumnRenamed("amounts", "built"), list(ASSET_DAY_KEY), "full"
    )
    return joined_df.filter(~F.col("amounts").eqNullSafe(F.col("built"))).select(
        *ASSET_DAY_KEY
    )


def find_affected_assets(
    changed_keys_df: DataFrame, recent_df: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return each asset in ``changed_keys_df`` with its changed dates (``touched_days``) and a ``looks_back`` flag.

    The flag is true if the asset needs older history, because ``recent_df`` has fewer than ``lookback_rows`` prices
    before its first changed date.
    """
    frame_end = F.get(F.sort_array(F.collect_list("date")), lookback_rows - 1)
    return (
        union_all(
            [
                changed_keys_df.select("asset_id", F.col("date").alias("touched_day")),
                recent_df.select(*ASSET_DAY_KEY),
            ]
        )
        .groupBy("asset_id")
        .agg(
            F.collect_set("touched_day").alias("touched_days"),
            F.coalesce(F.min("touched_day") <= frame_end, F.lit(True)).alias(
                "looks_back"
            ),
        )
        .filter(F.size("touched_days") > 0)
    )


def flag_affected_rows(history_df: DataFrame, lookback_rows: int) -> DataFrame:
    """Add a ``reached`` flag marking the price rows affected by their asset's ``touched_days``.

    A changed date affects its own row or, if that row was deleted, the next one. Returns and rolling windows propagate
    the change to the following ``lookback_rows`` rows.
    """
    row_number = F.col("row")
    previous_date = F.col("previous_date")
    is_changed = F.exists(
        "touched_days",
        lambda day: (day <= F.col("date"))
        & F.coalesce(day > previous_date, F.lit(True)),
    )
    window = features.asset_window()
    numbered_df = history_df.withColumns(
        {
            "row": F.row_number().over(window),
            "previous_date": F.lag("date").over(window),
        }
    )
    flagged_df = numbered_df.withColumn(
        "touched_row", F.when(is_changed, row_number)
    ).drop("touched_days")
    return flagged_df.withColumn(
        "reached",
        row_number - F.max("touched_row").over(features.expanding_window())
        <= lookback_rows,
    )


def with_revised_sentiment(
    fact_df: DataFrame, sentiment_df: DataFrame, revised_dates_df: DataFrame
) -> DataFrame:
    """Return the existing fact rows for the revised dates with updated sentiment.

    The number of dates is bounded by the calendar, so they are safe to broadcast.
    """
    affected_df = fact_df.join(F.broadcast(revised_dates_df), "date", "left_semi")
    return features.with_sentiment(affected_df.drop("fear_greed"), sentiment_df)


def find_replacement_rows(
    withdrawn_df: DataFrame,
    remaining_raw_df: DataFrame,
    max_broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Restage the keys in ``withdrawn_df`` from the remaining RAW records.

    For up to ``max_broadcast_keys`` keys, their hashes are broadcast to prefilter RAW before the shuffle. The exact key
    join runs after deduplication, so a key with many duplicates cannot skew it.
    """
    candidates_df = staging.prepare_candidates(remaining_raw_df)
    if withdrawn_df.count() <= max_broadcast_keys:
        key_hash = F.xxhash64(*ASSET_DAY_KEY)
        candidates_df = candidates_df.join(
            F.broadcast(withdrawn_df.select(key_hash.alias("wanted"))),
            key_hash == F.col("wanted"),
            "left_semi",
        )
    return staging.deduplicate_prices(candidates_df, staging.PRICE_PRECEDENCE).join(
        withdrawn_df, list(ASSET_DAY_KEY), "left_semi"
    )


def rollback_changes(withdrawn_df: DataFrame, restored_df: DataFrame) -> DataFrame:
    """Build a change log marking each withdrawn row as REMOVED or RESTORED, with any replacement close and batch."""
    replacements_df = restored_df.select(
        *ASSET_DAY_KEY,
        F.col("close").alias("new_close"),
        F.col("_batch_id").alias("new_batch_id"),
    )
    return withdrawn_df.join(replacements_df, list(ASSET_DAY_KEY), "left").select(
        *ASSET_DAY_KEY,
        F.when(F.isnull("new_close"), REMOVED).otherwise(RESTORED).alias("action"),
        F.col("close").alias("old_close"),
        "new_close",
        "new_batch_id",
        F.col("_batch_id").alias("withdrawn_batch_id"),
    )
