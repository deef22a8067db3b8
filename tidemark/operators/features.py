"""Per-asset time series features over staged prices.

All windows share the same partitioning and ordering, so any combination of them costs one shuffle and one sort. Window
frames count rows, not days, so a gap in a series widens the date range they cover.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions import market
from tidemark.operators.ranking import top_per_group

SHORT_FRAME_ROWS = 7
LONG_FRAME_ROWS = 30


def asset_window(time: str = "date") -> WindowSpec:
    """Return a per-asset window in time order. Null dates, which occur only in uncleaned staging data, sort last."""
    return Window.partitionBy("asset_id").orderBy(F.col(time).asc_nulls_last())


def trailing_window(count: int, time: str = "date") -> WindowSpec:
    """Return a window of ``count`` rows ending at the current row, or fewer at the start of a series."""
    return asset_window(time).rowsBetween(1 - count, Window.currentRow)


def expanding_window(time: str = "date") -> WindowSpec:
    """Return a window over an asset's rows up to and including the current row."""
    return asset_window(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over all of an asset's rows in date order."""
    return asset_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_day_value(column: str) -> Column:
    """Return the column's value on the previous calendar day, or null if the asset has no row for that day."""
    is_consecutive = F.datediff("date", F.lag("date").over(asset_window())) == 1
    return F.when(is_consecutive, F.lag(column).over(asset_window()))


def next_day_value(column: str) -> Column:
    """Return the column's value on the next calendar day, or null if the asset has no row for that day."""
    is_consecutive = F.datediff(F.lead("date").over(asset_window()), "date") == 1
    return F.when(is_consecutive, F.lead(column).over(asset_window()))


def with_returns(prices: DataFrame, previous_close: Column | None = None) -> DataFrame:
    """Add ``return_1d`` and ``log_return_1d`` relative to ``previous_close``.

    ``previous_close`` defaults to the previous row's close, regardless of any gap in dates.
    """
    close = F.col("close")
    previous = F.col("previous_close")
    previous_close_expr = (
        F.lag(close).over(asset_window()) if previous_close is None else previous_close
    )
    return prices.withColumn("previous_close", previous_close_expr).withColumns(
        {
            "return_1d": market.simple_return(close, previous),
            "log_return_1d": market.log_return(close, previous),
        }
    )


def one_day_returns(prices: DataFrame) -> DataFrame:
    """Apply ``with_returns`` and keep only rows whose asset also has a row for the previous day."""
    days_since = F.datediff("date", F.lag("date").over(asset_window()))
    return (
        with_returns(prices.withColumn("days_since", days_since))
        .filter(F.col("days_since") == 1)
        .drop("days_since")
    )


def with_rolling_risk(returns: DataFrame) -> DataFrame:
    """Add both rolling volatilities, the drawdown from the rolling peak and the volatility regime.

    Partial windows are allowed, so volatility is null only for an asset's first two rows. ``max_drawdown_30d`` is the
    current drawdown from the peak, not the maximum drawdown within the frame.
    """
    short_window = trailing_window(SHORT_FRAME_ROWS)
    long_window = trailing_window(LONG_FRAME_ROWS)
    return returns.withColumns(
        {
            "volatility_7d": F.stddev_samp("log_return_1d").over(short_window),
            "volatility_30d": F.stddev_samp("log_return_1d").over(long_window),
            "max_drawdown_30d": market.drawdown(
                F.col("close"), F.max("close").over(long_window)
            ),
        }
    ).withColumn("volatility_regime", market.classify_regime(F.col("volatility_30d")))


def with_risk(prices: DataFrame) -> DataFrame:
    """Add returns and rolling risk metrics, which depend only on closing prices."""
    return with_rolling_risk(with_returns(prices))


def prune_for_date_range(
    prices: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep only the rows needed for rolling metrics in the date range, since window frames are costly to evaluate."""
    frame_end = F.lead("date", LONG_FRAME_ROWS).over(asset_window())
    is_needed = F.coalesce(frame_end >= start_date, F.lit(True)) & F.coalesce(
        F.col("date") <= end_date, F.lit(True)
    )
    return (
        prices.withColumn("needed", is_needed).filter("needed").drop("needed")
        if start_date or end_date
        else prices
    )


def prune_for_latest_rows(prices: DataFrame, count: int) -> DataFrame:
    """Keep only the rows needed to compute rolling metrics for each asset's latest ``count`` rows."""
    return top_per_group(
        prices, ["asset_id"], count + LONG_FRAME_ROWS, F.desc("date")
    ).drop("position")


def join_daily_values(df: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Left join on ``date`` with a table that has one row per date.

    Such a table has at most 366 rows per year regardless of the number of assets, so it is safe to broadcast. This
    avoids shuffling the large side and prevents skew on dates with many rows.
    """
    return df.join(F.broadcast(daily_values), "date", "left")


def with_sentiment(df: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add ``fear_greed`` from staged sentiment for the same date. Missing values are not filled from other dates."""
    return join_daily_values(
        df, sentiment.select("date", F.col("fear_greed_value").alias("fear_greed"))
    )


def with_run_number(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``run``, which starts at 1 per asset and increments whenever ``columns`` change. Nulls compare as equal."""
    state = F.struct(*columns)
    change_flags = df.withColumn(
        "run", (~state.eqNullSafe(F.lag(state).over(asset_window()))).cast("int")
    )
    return change_flags.withColumn(
        "run", F.sum("run").over(expanding_window()).cast("int")
    )
