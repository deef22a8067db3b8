"""GARCH(1,1) with variance targeting (Bollerslev 1986), fitted to every asset by maximum likelihood."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import features
from tidemark.operators.series import chunk_by_length, collect_series, pad_series
from tidemark.schemas import build_schema

MAX_PERSISTENCE = 0.999

FITS_SCHEMA = build_schema(
    asset_id="string",
    returns="bigint",
    mean_square="double",
    alpha="double",
    beta="double",
    log_likelihood="double",
    next_volatility="double",
)

# The likelihood can have several local maxima, so search a full grid first and then refine around the best point.
_GRID_STEPS = 20
_REFINEMENTS = 6
_MAX_RETURNS_PER_CHUNK = 50_000


def fit_volatility(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return the fitted parameters and next-day volatility forecast for each asset.

    Assets with fewer than ``min_returns`` returns, or with only zero returns, are skipped.
    """
    returns = features.with_returns(prices).filter(F.isnotnull("log_return_1d"))
    squared_returns = returns.withColumn("square", F.pow("log_return_1d", 2))
    series = collect_series(
        squared_returns, ["square"], F.avg("square").alias("mean_square")
    ).drop("date")
    return series.filter(
        (F.size("square") >= min_returns) & (F.col("mean_square") > 0)
    ).mapInArrow(_fit_assets, FITS_SCHEMA)


def _run_filter(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss (-2 * log likelihood) and variance forecast for each asset and candidate parameter pair.

    Values are normalised by the asset's mean squared return. Assets must be sorted by descending series length, so that
    the active series at each step are the leading rows.
    """
    omega = 1 - alpha - beta
    variance = np.ones(alpha.shape)
    loss = np.zeros(alpha.shape)
    for step in range(squared_returns.shape[1]):
        active = slice(np.count_nonzero(lengths > step))
        squared_return = squared_returns[active, step, None]
        current_variance = variance[active]
        loss[active] += np.log(current_variance) + squared_return / current_variance
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * current_variance
        )
    return loss, variance


def _grid_search(squared_returns: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return each asset's best alpha and beta, with the corresponding loss and variance forecast."""
    grid = (
        np.array([(a, b) for a in range(_GRID_STEPS) for b in range(_GRID_STEPS - a)]).T
        / _GRID_STEPS
    )
    offsets = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)]).T / _GRID_STEPS
    alpha, beta = (np.tile(values, (len(squared_returns), 1)) for values in grid)
    for refinement in range(1, _REFINEMENTS + 2):
        loss, variance = _run_filter(squared_returns, lengths, alpha, beta)
        best_index = loss.argmin(1, keepdims=True)
        best = [
            np.take_along_axis(values, best_index, 1)
            for values in (alpha, beta, loss, variance)
        ]
        alpha, beta = (
            best[0] + offsets[0] / 2**refinement,
            best[1] + offsets[1] / 2**refinement,
        )
        feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        alpha, beta = np.where(feasible, alpha, best[0]), np.where(
            feasible, beta, best[1]
        )
    return [values[:, 0] for values in best]


def _fit_assets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for assets in chunk_by_length(batches, "square", _MAX_RETURNS_PER_CHUNK):
        lengths = assets["square"].value_lengths().to_numpy().astype(np.int64)
        mean_square = assets["mean_square"].to_numpy()
        alpha, beta, loss, variance = _grid_search(
            pad_series(assets["square"], 0.0) / mean_square[:, None], lengths
        )
        log_likelihood = -0.5 * (loss + lengths * np.log(mean_square))
        fit_columns = [alpha, beta, log_likelihood, np.sqrt(variance * mean_square)]
        yield pa.record_batch(
            [assets["asset_id"], lengths, mean_square, *fit_columns],
            names=FITS_SCHEMA.names,
        )
