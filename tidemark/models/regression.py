"""Ordinary least squares per volatility regime, solved from co-moments computed in a single pass."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.functions.market import SENTIMENT_RANGE
from tidemark.functions.statistics import varies
from tidemark.operators import features
from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema

_ESTIMATE_COLUMNS = (
    "intercept",
    "sentiment_coef",
    "return_coef",
    "volatility_coef",
    "rmse",
)
FITS_SCHEMA = build_schema(
    volatility_regime="string",
    samples="bigint",
    **dict.fromkeys(_ESTIMATE_COLUMNS, "double"),
)

_FEATURE_COLUMNS = ("sentiment", "log_return_1d", "volatility_30d")
_VARIABLES = (*_FEATURE_COLUMNS, "next_return")
# Features whose correlation matrix has an eigenvalue below this are collinear within double precision.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_next_return_model(
    risk: DataFrame, sentiment: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Regress the next-day log return on sentiment (0 to 1), the current log return and volatility for each regime.

    Estimates are null if there are too few samples or there is no unique solution.
    """
    samples = (
        features.with_sentiment(risk, sentiment)
        .withColumns(
            {
                "sentiment": F.col("fear_greed") / SENTIMENT_RANGE[1],
                "next_return": features.next_day_value("log_return_1d"),
            }
        )
        .dropna(subset=list(_VARIABLES))
    )
    moments = samples.groupBy("volatility_regime").agg(
        F.count("*").alias("samples"),
        F.array(*[varies(F.col(name)) for name in _FEATURE_COLUMNS]).alias("varies"),
        F.array(*[F.avg(name) for name in _VARIABLES]).alias("means"),
        F.array(
            *[
                F.covar_pop(*pair)
                for pair in combinations_with_replacement(_VARIABLES, 2)
            ]
        ).alias("covariances"),
    )
    fits = [
        (row.volatility_regime, row.samples, *_solve_ols(row, min_samples))
        for row in moments.collect()
    ]
    return small_frame(risk.sparkSession, fits, FITS_SCHEMA)


def _solve_ols(moments: Row, min_samples: int) -> list[float | None]:
    null_estimates: list[float | None] = [None] * len(_ESTIMATE_COLUMNS)
    if moments.samples < min_samples or not all(moments.varies):
        return null_estimates
    covariance = np.empty((len(_VARIABLES), len(_VARIABLES)))
    rows, columns = np.triu_indices_from(covariance)
    covariance[rows, columns] = covariance[columns, rows] = moments.covariances
    stddev = np.sqrt(covariance.diagonal()[:-1])
    target_covariance = covariance[-1, :-1]
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
    ):
        return null_estimates
    slopes = np.linalg.solve(correlation, target_covariance / stddev) / stddev
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [
        intercept,
        *slopes,
        np.sqrt(max(covariance[-1, -1] - slopes @ target_covariance, 0.0)),
    ]
