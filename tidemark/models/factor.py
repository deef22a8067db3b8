"""Market factor model: the first principal component of all assets' returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.analytics.correlation import CorrelationPeriod, build_return_series
from tidemark.analytics.correlation_tiles import ReturnsBlock, centre_returns
from tidemark.operators.frames import empty_frame
from tidemark.operators.series import sum_over_tasks
from tidemark.schemas import build_schema

LOADINGS_SCHEMA = build_schema(
    asset_id="string", returns="int", loading="double", explained_share="double"
)


def fit_market_factor(prices: DataFrame, period: CorrelationPeriod) -> DataFrame:
    """Return each asset's factor loading and the factor's explained variance ratio on standardised returns.

    The covariance matrix grows quadratically with the number of assets. The days-by-days Gram matrix of the same
    returns has the same leading eigenvalue, and is a sum over assets that can be distributed across tasks. Its leading
    eigenvector is the factor's time series, and projecting an asset's returns onto it gives that asset's loading.
    """
    series = build_return_series(prices, period).filter("varies")
    day_count = period.day_count

    def standardise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[ReturnsBlock, np.ndarray]]:
        for batch in batches:
            block = ReturnsBlock.of(pa.table(batch), day_count)
            deviations = centre_returns(block.returns, block.present)
            yield block, deviations / np.sqrt(
                (deviations**2).sum(1) / (block.present.sum(1) - 1)
            )[:, None]

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.vstack([z_scores.T @ z_scores, z_scores.sum(0)]).ravel()
            for _, z_scores in standardise(batches)
        )

    totals = sum_over_tasks(series, compute_partial_sums)
    if totals is None:
        return empty_frame(prices.sparkSession, LOADINGS_SCHEMA)
    gram = totals[:-day_count].reshape(day_count, day_count)
    day_sums = totals[-day_count:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor_series = eigenvectors[:, -1] / np.copysign(
        np.sqrt(eigenvalues[-1]), day_sums @ eigenvectors[:, -1]
    )
    explained_share = eigenvalues[-1] / np.trace(gram)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, z_scores in standardise(batches):
            counts = block.present.sum(1).astype(np.int32)
            yield pa.record_batch(
                [
                    block.ids,
                    counts,
                    z_scores @ factor_series,
                    np.full(len(z_scores), explained_share),
                ],
                names=LOADINGS_SCHEMA.names,
            )

    return series.mapInArrow(compute_loadings, LOADINGS_SCHEMA)
