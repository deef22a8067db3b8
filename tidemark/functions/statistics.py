"""Statistical expressions. On degenerate groups, aggregates return null instead of floating-point noise or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(value: Column) -> Column:
    """Check whether the group has at least two distinct values.

    Compares min and max because the computed variance of a constant group is not always exactly zero.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Compute the Pearson correlation over non-null pairs. Return null for too few pairs or a constant column."""
    both_non_null = x.isNotNull() & y.isNotNull()
    x = F.when(both_non_null, x)
    y = F.when(both_non_null, y)
    is_defined = (F.count(x) >= min_pairs) & varies(x) & varies(y)
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` so that outliers cannot dominate a model fit. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
