"""Point-in-time features for each check date, for training and backtesting without look-ahead bias.

To avoid restaging RAW for every check date, each delivered record gets a validity interval, from the first check date
on which it is available until the next delivery supersedes it. An asset's features can only change when an interval
starts, so they are computed only on those dates, from the days still in the lookback window, and then forward-filled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import market
from tidemark.functions.times import interval_literal
from tidemark.operators import deliveries, features, staging
from tidemark.operators.dedup import deduplicate_by_key
from tidemark.schemas import ASSET_DAY_KEY

DEFAULT_CUTOFF = timedelta(hours=8)


def feature_history(
    raw_prices: DataFrame,
    raw_sentiment: DataFrame,
    final_prices: DataFrame,
    cutoff: timedelta = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the latest available day's features and final values for each ``check_date`` and asset.

    Check dates are the dates on which any price was ingested, each evaluated as of ``cutoff`` past midnight. A row is
    available once it has been ingested and is no longer future-dated. Rows without an ingestion timestamp are excluded.
    """
    check_dates = (
        raw_prices.select(deliveries.ingest_date())
        .agg(F.collect_set("ingest_date"))
        .first()[0]
    )
    closes = _validity_intervals(
        staging.filter_valid_prices(raw_prices),
        ASSET_DAY_KEY,
        staging.price_precedence(through="close"),
        cutoff,
    )
    feature_versions = _compute_frame_features(_build_as_of_frames(closes)).withColumn(
        "until", F.lead("since").over(features.asset_window("since"))
    )
    valid_check_dates = F.filter(F.lit(check_dates).cast("array<date>"), _is_valid_at)
    as_of_features = feature_versions.withColumn(
        "check_date", F.explode(valid_check_dates)
    ).drop("since", "until")

    sentiment = _validity_intervals(
        staging.filter_valid_sentiment(raw_sentiment),
        ["date"],
        staging.SENTIMENT_PRECEDENCE,
        cutoff,
    )
    sentiment = sentiment.groupBy("date").agg(
        F.collect_list(F.struct("since", "fear_greed_value")).alias("moods")
    )
    as_of_sentiment = F.array_max(
        F.filter("moods", lambda version: version.since <= F.col("check_date"))
    )
    final_values = features.with_risk(final_prices).select(
        *ASSET_DAY_KEY, "close", "volatility_regime"
    )
    return (
        features.join_daily_values(as_of_features, sentiment)
        .withColumn("fear_greed", as_of_sentiment["fear_greed_value"])
        .join(
            final_values.toDF(*ASSET_DAY_KEY, "final_close", "final_regime"),
            list(ASSET_DAY_KEY),
            "left",
        )
        .select(
            *("check_date", *ASSET_DAY_KEY, "close", "return_1d", "fear_greed"),
            *(*schemas.ROLLING_RISK.names, "final_close", "final_regime"),
        )
    )


def _validity_intervals(
    valid_df: DataFrame, keys: list[str], precedence: tuple[str, ...], cutoff: timedelta
) -> DataFrame:
    """Deduplicate by key and first available date, and add each record's validity interval ``[since, until)``."""
    ingested_at = F.col("_ingested_at")
    first_cutoff_date = F.date_add(
        (ingested_at - interval_literal(cutoff + timedelta(microseconds=1))).cast(
            "date"
        ),
        1,
    )
    versions = valid_df.filter(ingested_at.isNotNull()).withColumn(
        "since", F.greatest(first_cutoff_date, F.col("date"))
    )
    version_window = Window.partitionBy(*keys).orderBy("since")
    return deduplicate_by_key(versions, [*keys, "since"], precedence).withColumn(
        "until", F.lead("since").over(version_window)
    )


def _interval_contains(since: Column, until: Column, morning: Column) -> Column:
    return (since <= morning) & F.coalesce(morning < until, F.lit(True))


def _is_valid_at(morning: Column) -> Column:
    return _interval_contains(F.col("since"), F.col("until"), morning)


def _build_as_of_frames(closes: DataFrame) -> DataFrame:
    """Build a frame of available closes per asset and change date (``since``), ordered by ``age`` (1 is the latest).

    A day leaves the lookback window once enough later days are available to fill a frame, plus one for the first return.
    Frames are sliced from one array per asset, whose size is bounded by the date range. They contain many times more
    rows than the input, so they are emitted in order with each ``previous`` close, and no task has to sort or buffer them.
    """
    asset_days = closes.groupBy(*ASSET_DAY_KEY).agg(
        F.min("since").alias("first_known"),
        F.collect_list(F.struct("since", "until", "close")).alias("reigns"),
    )
    following_window = features.asset_window().rowsBetween(
        1, features.LONG_FRAME_ROWS + 1
    )
    expiry_date = F.when(
        F.count("*").over(following_window) > features.LONG_FRAME_ROWS,
        F.max("first_known").over(following_window),
    )
    versions = asset_days.withColumn("passed", expiry_date).select(
        *ASSET_DAY_KEY, "passed", F.inline("reigns")
    )
    versions = versions.withColumn("until", F.least("until", "passed"))
    version_in_lookback = F.when(
        _is_valid_at(F.col("since")), F.struct("date", "since", "until", "close")
    )
    asset_histories = versions.groupBy("asset_id").agg(
        F.collect_set("since").alias("changes"),
        F.sort_array(F.collect_list(version_in_lookback), asc=False).alias("reigns"),
    )

    def build_frame(morning: Column) -> Column:
        valid_versions = F.filter(
            "reigns",
            lambda version: _interval_contains(version.since, version.until, morning),
        )
        return F.struct(
            morning.alias("since"),
            F.slice(valid_versions, 1, features.LONG_FRAME_ROWS + 1).alias("frame"),
        )

    frames = asset_histories.select(
        "asset_id", F.inline(F.transform("changes", build_frame))
    )
    frame_rows = frames.withColumn(
        "age", F.explode(F.sequence(F.lit(1), F.size("frame")))
    )
    current_day = F.get("frame", F.col("age") - 1)
    previous_day = F.get("frame", "age")
    columns = {
        "date": current_day["date"],
        "close": current_day["close"],
        "previous": previous_day["close"],
    }
    return frame_rows.withColumns(columns).drop("frame")


def _compute_frame_features(frames: DataFrame) -> DataFrame:
    """Compute the return and rolling risk metrics for the latest day of each frame."""
    close, age = F.col("close"), F.col("age")

    def limit_to_latest(num_rows: int, value: Column) -> Column:
        return F.when(age <= num_rows, value)

    log_return = market.log_return(close, F.col("previous"))
    latest_close = F.max(limit_to_latest(1, close))
    peak_close = F.max(limit_to_latest(features.LONG_FRAME_ROWS, close))
    frame_features = frames.groupBy("asset_id", "since").agg(
        F.max("date").alias("date"),
        latest_close.alias("close"),
        F.max(limit_to_latest(1, market.simple_return(close, F.col("previous")))).alias(
            "return_1d"
        ),
        F.stddev_samp(limit_to_latest(features.SHORT_FRAME_ROWS, log_return)).alias(
            "volatility_7d"
        ),
        F.stddev_samp(limit_to_latest(features.LONG_FRAME_ROWS, log_return)).alias(
            "volatility_30d"
        ),
        market.drawdown(latest_close, peak_close).alias("max_drawdown_30d"),
    )
    return frame_features.withColumn(
        "volatility_regime", market.classify_regime(F.col("volatility_30d"))
    )
