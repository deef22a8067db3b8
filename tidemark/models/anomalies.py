"""Multivariate anomaly detection for asset-days, based on price, volume, market cap and sentiment.

Each day is represented by a few signals, standardised per asset. Their joint distribution is estimated from the inliers
of all assets, and a day's score is its Mahalanobis distance from that distribution. A day can therefore be flagged for
an unusual combination, such as a large move on thin volume, even if no single signal is extreme.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.functions.market import finite_or_null, log_return
from tidemark.operators import features
from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema

SIGNALS = (
    "price_move",
    "move_size",
    "volume_change",
    "turnover",
    "supply_change",
    "sentiment_change",
)
REVIEW_THRESHOLD = 10.0

# Floor on a signal's scale, so that rounding noise in a flat series is not flagged as an anomaly.
_MIN_SCALE = 0.005
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# Floor on the eigenvalues of the covariance matrix, since smaller variance estimates are unreliable.
_MIN_VARIANCE = 0.1

PARAMETERS_SCHEMA = build_schema(
    signal="string", other_signal="string", mean="double", covariance="double"
)
SCORES_SCHEMA = build_schema(
    asset_id="string",
    date="date",
    anomaly_score="double",
    main_signal="string",
    signals_known="int",
    needs_review="boolean",
)


@dataclass(frozen=True)
class BaselineModel:
    """The mean and covariance of the ``SIGNALS``, excluding outliers."""

    mean: np.ndarray
    covariance: np.ndarray

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row per pair of signals, with their covariance and the first signal's mean."""
        rows = [
            (SIGNALS[i], SIGNALS[j], self.mean[i], value)
            for (i, j), value in np.ndenumerate(self.covariance)
        ]
        return small_frame(spark, rows, PARAMETERS_SCHEMA)


def _log_change(value: Column) -> Column:
    return log_return(value, F.lag(value).over(features.asset_window()))


def daily_signals(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Compute each asset-day's ``SIGNALS`` as robust z-scores (per-asset median and IQR). Missing signals are null."""
    close, volume, market_cap, fear_greed = (
        F.col(name) for name in ("close", "volume", "market_cap", "fear_greed")
    )
    raw_signals = {
        "price_move": _log_change(close),
        "volume_change": _log_change(volume),
        "turnover": log_return(volume, market_cap),
        "supply_change": _log_change(market_cap / close),
        "sentiment_change": (
            fear_greed - F.lag(fear_greed).over(features.asset_window())
        )
        / 100,
    }
    daily_df = features.with_sentiment(prices, sentiment).withColumns(raw_signals)
    daily_df = daily_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in raw_signals}
    ).withColumns(
        {
            f"{name}_quartiles": F.percentile(name, [0.25, 0.5, 0.75]).over(
                features.full_history_window()
            )
            for name in raw_signals
        }
    )

    def standardise(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
        return (F.col(name) - median) / F.greatest(
            (q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SCALE)
        )

    daily_df = daily_df.withColumns({name: standardise(name) for name in raw_signals})
    return scratch.materialize(
        daily_df.withColumn("move_size", F.sqrt(F.abs("price_move"))).select(
            "asset_id", "date", *SIGNALS
        )
    )


def fit_baseline(signals: DataFrame, outlier_threshold: float = 4.0) -> BaselineModel:
    """Estimate the inlier mean and covariance in one pass, using pairwise deletion for missing values.

    Values beyond ``outlier_threshold`` robust standard deviations are excluded from the fit but are still scored.
    """
    inliers = signals.withColumns(
        {
            name: F.when(F.abs(name) <= outlier_threshold, F.col(name))
            for name in SIGNALS
        }
    )
    moments = inliers.agg(
        F.array(*[F.avg(name) for name in SIGNALS]),
        F.array(
            *[F.covar_pop(*pair) for pair in combinations_with_replacement(SIGNALS, 2)]
        ),
    ).first()
    mean, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
    covariance[np.triu_indices_from(covariance)] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    return BaselineModel(
        mean, eigenvectors * eigenvalues.clip(_MIN_VARIANCE) @ eigenvectors.T
    )


def _precision_matrices(covariance: np.ndarray) -> np.ndarray:
    """Precompute the inverse covariance for every subset of observed signals, indexed by bitmask."""
    precisions = np.zeros((2 ** len(SIGNALS), *covariance.shape))
    for precision, observed in zip(
        precisions, product((False, True), repeat=len(SIGNALS)), strict=True
    ):
        precision[np.ix_(observed, observed)] = np.linalg.inv(
            covariance[np.ix_(observed, observed)]
        )
    return precisions


def score_days(signals: DataFrame, baseline: BaselineModel) -> DataFrame:
    """Return each asset-day's ``anomaly_score`` over its non-null signals, the top contributor and ``needs_review``."""
    precisions = _precision_matrices(baseline.covariance)
    bit_weights = 2 ** np.arange(len(SIGNALS))[::-1]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in SIGNALS]
            )
            observed = ~np.isnan(values)
            deviations = np.nan_to_num(values - baseline.mean)
            contributions = deviations * np.einsum(
                "dij,dj->di", precisions[observed @ bit_weights], deviations
            )
            distance = np.sqrt(contributions.sum(1).clip(0))
            main_signal = pa.array(SIGNALS).take(
                pa.array(contributions.argmax(1), mask=distance == 0)
            )
            score_columns = [
                distance,
                main_signal,
                observed.sum(1, dtype=np.int32),
                distance > REVIEW_THRESHOLD,
            ]
            yield pa.record_batch(
                [batch["asset_id"], batch["date"], *score_columns],
                names=SCORES_SCHEMA.names,
            )

    return signals.mapInArrow(score_batches, SCORES_SCHEMA)
