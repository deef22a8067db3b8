"""Column expressions for market metrics. Undefined results are null, never an error or infinity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volatility regimes in ascending order, and the daily volatility thresholds between them.
REGIMES = ("LOW", "NORMAL", "HIGH", "EXTREME")
REGIME_BOUNDS = (0.02, 0.05, 0.08)

# Valid range and published labels of the sentiment index.
SENTIMENT_RANGE = (0, 100)
SENTIMENT_LABELS = ("Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN fails the comparison too, because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Check whether a number is finite and positive, using plain comparisons to allow Parquet predicate pushdown."""
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def simple_return(close: Column, previous: Column) -> Column:
    """Compute the simple return, or null unless the previous close is positive."""
    return F.when(previous > 0, (close - previous) / previous)


def log_return(close: Column, previous: Column) -> Column:
    """Compute the log return, or null unless both closes are positive."""
    return F.when((previous > 0) & (close > 0), F.log(close / previous))


def intraday_range(high: Column, low: Column, close: Column) -> Column:
    """Compute the high-low range as a fraction of the close, or null unless the close is positive."""
    return F.when(close > 0, (high - low) / close)


def drawdown(close: Column, peak: Column) -> Column:
    """Compute the drawdown relative to a peak: 0 at the peak, negative below it."""
    return F.try_divide(close - peak, peak)


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Map ``value`` to its bucket label. Lower bounds are inclusive and nulls are preserved."""
    bucket_expr = F.when(value.isNull(), None)
    for upper_bound, label in zip(bounds, labels[:-1], strict=True):
        bucket_expr = bucket_expr.when(value < upper_bound, label)
    return bucket_expr.otherwise(labels[-1])


def classify_regime(volatility: Column) -> Column:
    """Map daily volatility to its regime label."""
    return bucketize(volatility, REGIME_BOUNDS, REGIMES)
