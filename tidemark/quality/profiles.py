"""Source feed profiling: exact null, duplicate and latency metrics, plus sketches for low-cost monitoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.text import asset_key
from tidemark.functions.times import seconds_between
from tidemark.operators import deliveries, staging, trades
from tidemark.operators.dedup import find_duplicate_keys
from tidemark.operators.frames import prepend_literals, union_all
from tidemark.quality.gates import CRITICAL_COLUMNS

RAW_KEYS = {"raw_prices": schemas.ASSET_DAY_KEY, "raw_sentiment": ("date",)}

# A theta sketch with 2**14 entries is exact up to that many distinct values, with a 0.8% standard error above that.
_HLL_LG_CONFIG_K = 14
# With this many counters, the error of a frequent-items sketch is below 0.05% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
_SKETCH_GROUPS = 1000


def count_nulls(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls per table and column, scanning each table once. Only critical columns can fail the check."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = df.agg(
            F.count("*").alias("row_count"),
            *[F.count(column).alias(column) for column in df.columns],
        )
        return non_null_counts.unpivot(
            "row_count", df.columns, "column_name", "filled"
        ).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            F.col("column_name").isin(*CRITICAL_COLUMNS[name]).alias("critical"),
        )

    profiles = union_all(profile_table(name, df) for name, df in raw_tables.items())
    return profiles.withColumn(
        "passed", ~F.col("critical") | (F.col("null_count") == 0)
    )


def duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each table, comparing values exactly as stored."""
    return union_all(
        prepend_literals(find_duplicate_keys(df, RAW_KEYS[name]), table_name=name)
        for name, df in raw_tables.items()
    )


def estimate_distinct_keys(raw_prices: DataFrame) -> DataFrame:
    """Estimate distinct assets and asset-days among valid rows, per ingest date and its trailing 7-day window.

    Weekly estimates are unions of daily sketches, so RAW is scanned once and no keys are shuffled. A theta union
    retains the smallest hashes, so the estimates are unaffected by row order and duplicates.
    """
    daily_sketches = (
        staging.filter_valid_prices(raw_prices.filter(F.isnotnull("_ingested_at")))
        .groupBy(deliveries.ingest_date())
        .agg(
            F.count("*").alias("valid_rows"),
            F.theta_sketch_agg(F.xxhash64("asset_id"), _HLL_LG_CONFIG_K).alias(
                "assets"
            ),
            F.theta_sketch_agg(
                F.xxhash64(*schemas.ASSET_DAY_KEY), _HLL_LG_CONFIG_K
            ).alias("asset_days"),
        )
    )
    exploded_df = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("age") == 0
    sketches = {
        name: F.when(is_same_day, F.col(name)) for name in ("assets", "asset_days")
    }
    sketches |= {f"{name}_7d": F.col(name) for name in sketches}
    return (
        exploded_df.groupBy(F.date_add("ingest_date", "age").alias("ingest_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("valid_rows"))).alias("valid_rows"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(sketch, _HLL_LG_CONFIG_K)
                ).alias(name)
                for name, sketch in sketches.items()
            ],
        )
        .filter(F.isnotnull("valid_rows"))
    )


def find_heavy_hitter_assets(
    raw_prices: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the assets estimated to account for more than ``min_share`` of all rows.

    Each task emits one fixed-size sketch. These are merged in two stages so that no single task receives them all.
    """
    asset_ids = raw_prices.filter(F.isnotnull("asset_id")).select(
        asset_key(F.col("asset_id")).alias("asset_id")
    )
    max_items = F.lit(_MAX_ITEMS_TRACKED)
    groups = asset_ids.withColumn(
        "group", F.spark_partition_id() % _SKETCH_GROUPS
    ).groupBy("group")
    sketch = F.call_function("approx_top_k_accumulate", F.col("asset_id"), max_items)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    frequent_items = F.call_function("approx_top_k_estimate", merged_sketch, max_items)
    return (
        groups.agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Spark cannot combine an empty set of sketches. Grouping by a constant yields no groups on empty input.
        .groupBy(F.lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(F.inline("frequent").alias("asset_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") > min_share * F.col("total_rows"))
    )


def profile_trade_feed(ticks: DataFrame) -> DataFrame:
    """Return counts of distinct, duplicate, invalid and late trades, and the maximum delay, per venue and day."""
    delay = seconds_between(F.col("traded_at"), F.col("received_at"))
    messages = ticks.select(
        "trade_id",
        "venue",
        F.col("traded_at").cast("date").alias("date"),
        trades.is_valid_trade().alias("valid"),
        delay.alias("delay"),
    )
    return (
        messages.groupBy(messages.columns)
        .count()
        .groupBy("venue", "date")
        .agg(
            F.count("*").alias("trades"),
            F.sum(F.col("count") - 1).alias("copies"),
            (F.count("*") - F.count_if("valid")).alias("invalid_trades"),
            F.count_if(F.col("delay") > trades.MAX_DELAY.total_seconds()).alias(
                "late_trades"
            ),
            F.max("delay").alias("longest_delay_seconds"),
        )
    )
