"""Join price records with sentiment records for the same date that were ingested at around the same time.

Spark's stream-stream outer join requires a watermark, which would drop late rows and delay the latest prices. Instead,
both streams are unioned into one query, and each micro-batch appends the pairs that involve its own rows. An unmatched
price is appended with null sentiment, and that row is superseded once a match arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.functions.times import interval_literal
from tidemark.operators import staging
from tidemark.operators.frames import union_all
from tidemark.schemas import build_schema
from tidemark.sources.lake import CURATED, RAW_PRICES, RAW_SENTIMENT, STAGED, Lake
from tidemark.sources.tables import PERIOD, Partitioning, TableSpec
from tidemark.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

JOIN_TOLERANCE = timedelta(hours=1)

_PRICE = build_schema(
    asset_id="string", date="date", price_ingested_at="timestamp_ntz", close="double"
)

SENTIMENT_DELIVERIES = TableSpec(
    STAGED,
    "sentiment_deliveries",
    build_schema(date="date", sentiment_ingested_at="timestamp_ntz", fear_greed="int"),
)
PRICE_SENTIMENT_PAIRS = TableSpec(
    CURATED,
    "price_sentiment_pairs",
    build_schema(_PRICE, sentiment_ingested_at="timestamp_ntz", fear_greed="int"),
    Partitioning("price_ingested_at", "day"),
    append_only=True,
)


def _explode_candidate_load_days() -> Column:
    """Explode a sentiment record into one row per day on which a matching price could have been ingested."""
    ingested_at = F.col("sentiment_ingested_at")
    tolerance = interval_literal(JOIN_TOLERANCE)
    return F.explode(
        F.array_distinct(
            F.array(
                (ingested_at - tolerance).cast("date"),
                (ingested_at + tolerance).cast("date"),
            )
        )
    )


def join_prices_with_sentiment(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join each price to the sentiment records for its date that were ingested within ``JOIN_TOLERANCE`` of it.

    The ingestion day is part of the join key, so a price is compared only with records ingested around that day.
    """
    candidates = sentiment.withColumnRenamed("date", "sentiment_date").withColumn(
        "load_day", _explode_candidate_load_days()
    )
    ingested_at = F.col("price_ingested_at")
    join_conditions = [
        F.col("date") == F.col("sentiment_date"),
        ingested_at.cast("date") == F.col("load_day"),
        F.abs(ingested_at - F.col("sentiment_ingested_at"))
        <= interval_literal(JOIN_TOLERANCE),
    ]
    return prices.join(candidates, join_conditions, "left").select(
        PRICE_SENTIMENT_PAIRS.schema.names
    )


def join_sentiment(lake: Lake, pace: Pace = AVAILABLE_NOW) -> None:
    """Incrementally join RAW prices and sentiment. Pairs are deduplicated on read, so replaying a batch is safe."""
    sentiment_table = lake.table(SENTIMENT_DELIVERIES)
    pairs_table = lake.table(PRICE_SENTIMENT_PAIRS)

    def process_batch(batch: MicroBatch) -> None:
        new_prices = (
            batch.rows.filter(F.isnotnull("price_ingested_at"))
            .select(_PRICE.names)
            .distinct()
        )
        batch_sentiment = batch.rows.filter(
            F.isnotnull("sentiment_ingested_at")
        ).select(sentiment_table.spec.schema.names)
        with scratch.temporarily(
            batch_sentiment.subtract(sentiment_table.read())
        ) as new_sentiment:
            all_sentiment = sentiment_table.read().union(new_sentiment)
            new_pairs = join_prices_with_sentiment(new_prices, all_sentiment)
            if partitions := pairs_table.periods_of(
                new_sentiment.select(
                    _explode_candidate_load_days().alias("price_ingested_at")
                )
            ):
                existing_prices = (
                    pairs_table.read(bookkeeping=True)
                    .filter(F.col(PERIOD).isin(partitions))
                    .select(_PRICE.names)
                )
                late_matches = join_prices_with_sentiment(
                    existing_prices, new_sentiment
                ).filter(F.isnotnull("sentiment_ingested_at"))
                new_pairs = new_pairs.union(late_matches.distinct())
            pairs_table.append(new_pairs)
            if partitions:
                sentiment_table.replace(all_sentiment)

    raw_prices, raw_sentiment = (
        lake.table(spec).stream(pace.files_per_batch)
        for spec in (RAW_PRICES, RAW_SENTIMENT)
    )
    prices = staging.filter_valid_prices(raw_prices).select(
        "asset_id", "date", "_ingested_at", "close"
    )
    sentiment = staging.filter_valid_sentiment(raw_sentiment).select(
        "date", "_ingested_at", "fear_greed_value"
    )
    combined_stream = union_all(
        [prices.toDF(*_PRICE.names), sentiment.toDF(*sentiment_table.spec.schema.names)]
    )
    run_stream(lake, "sentiment_join", combined_stream, process_batch, pace)


def current_pairs(lake: Lake) -> DataFrame:
    """Return the distinct price-sentiment pairs so far. An unmatched price appears once, with null sentiment."""
    sentiment_struct = F.when(
        F.isnotnull("sentiment_ingested_at"),
        F.struct("sentiment_ingested_at", "fear_greed"),
    )
    prices = (
        lake.read(PRICE_SENTIMENT_PAIRS)
        .groupBy(_PRICE.names)
        .agg(F.collect_set(sentiment_struct).alias("partners"))
    )
    return prices.select(*_PRICE.names, F.inline_outer("partners"))
