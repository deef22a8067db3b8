"""NumPy kernels that compute one tile of the correlation matrix and reduce it to a few rows per asset."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.operators.components import local_component_roots

TIE_DECIMALS = 9

# Tiles are processed in square subtiles that fit in the CPU cache.
_SUBTILE_SIZE = 256
# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3


@dataclass(frozen=True)
class ReturnsBlock:
    """Asset-by-day returns matrix sorted by asset id, with a 0/1 mask of the days that have a return."""

    ids: pa.Array
    returns: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, series: pa.Table, day_count: int) -> ReturnsBlock:
        series = series.sort_by("asset_id")
        days = series["day"].combine_chunks()
        values = series["log_return_1d"].combine_chunks()
        indices = pc.list_parent_indices(days).to_numpy(), days.flatten().to_numpy()
        returns, mask = np.zeros((2, len(series), day_count))
        returns[indices], mask[indices] = values.flatten().to_numpy(), 1.0
        return cls(series["asset_id"].combine_chunks(), returns, mask)


def centre_returns(returns: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Subtract each row's mean over the days selected by ``mask``, and set all other days to zero."""
    return (
        returns - (returns * mask).sum(1, keepdims=True) / mask.sum(1, keepdims=True)
    ) * mask


def _correlate_pairs_stable(
    x: np.ndarray, y: np.ndarray, common_mask: np.ndarray
) -> np.ndarray:
    """Correlate row-aligned pairs by centring on their common days, which is slower but numerically stable.

    Constant series are detected by exact comparison and produce ``-inf``.
    """
    is_constant = [
        np.where(common_mask, values, np.inf).min(1)
        == np.where(common_mask, values, -np.inf).max(1)
        for values in (x, y)
    ]
    x, y = centre_returns(x, common_mask), centre_returns(y, common_mask)
    return np.where(
        is_constant[0] | is_constant[1],
        -np.inf,
        (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)),
    )


def _compute_moments(block: ReturnsBlock) -> list[np.ndarray]:
    """Stack the presence mask, centred returns and their squares, in chunks of ``_SUBTILE_SIZE`` assets."""
    deviations = centre_returns(block.returns, block.present)
    powers = np.stack([block.present, deviations, deviations**2])
    return [
        powers[:, start : start + _SUBTILE_SIZE]
        for start in range(0, len(block.ids), _SUBTILE_SIZE)
    ]


def _correlate_all_pairs(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return common day counts, correlations and a precision mask for all pairs from two ``_compute_moments`` chunks.

    Missing days are zero-filled, so every sum over a pair's common days is an entry of a matrix product.
    """
    common_days = x[0] @ y[0].T
    x_sum = x[1] @ y[0].T
    y_sum = x[0] @ y[1].T
    x_squares = common_days * (x[2] @ y[0].T)
    y_squares = common_days * (x[0] @ y[2].T)
    x_scaled_var = x_squares - x_sum * x_sum
    y_scaled_var = y_squares - y_sum * y_sum
    is_precise = (x_scaled_var > _CANCELLATION_THRESHOLD * x_squares) & (
        y_scaled_var > _CANCELLATION_THRESHOLD * y_squares
    )
    return (
        common_days,
        (common_days * (x[1] @ y[1].T) - x_sum * y_sum)
        / np.sqrt(x_scaled_var * y_scaled_var),
        is_precise,
    )


def _iter_subtile_correlations(
    left: ReturnsBlock, right: ReturnsBlock, min_days: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each subtile's row offset, column offset and correlations, with ``-inf`` for non-comparable pairs.

    When a block is compared with itself, only the upper triangle is used, so each pair appears once.
    """
    for (row_chunk, x), (col_chunk, y) in product(
        enumerate(_compute_moments(left)), enumerate(_compute_moments(right))
    ):
        if left is right and col_chunk < row_chunk:
            continue
        row_offset = row_chunk * _SUBTILE_SIZE
        col_offset = col_chunk * _SUBTILE_SIZE
        with np.errstate(divide="ignore", invalid="ignore"):
            common_days, subtile, is_precise = _correlate_all_pairs(x, y)
            is_comparable = (
                np.triu(common_days >= min_days, 1)
                if left is right and col_chunk == row_chunk
                else common_days >= min_days
            )
            subtile[~is_comparable] = -np.inf
            if (needs_recompute := is_comparable & ~is_precise).any():
                i, j = np.nonzero(needs_recompute)
                subtile[i, j] = _correlate_pairs_stable(
                    left.returns[row_offset + i],
                    right.returns[col_offset + j],
                    x[0, i] * y[0, j],
                )
        yield row_offset, col_offset, subtile


class _TopKAccumulator:
    """Running top-k matches for each asset in a block. Candidates arrive in id order, so ties go to the lowest id."""

    def __init__(self, block: ReturnsBlock, partners: ReturnsBlock, count: int) -> None:
        self.block, self.partners = block, partners
        self.scores = np.full((len(block.ids), count), -np.inf)
        self.chosen = np.zeros(self.scores.shape, dtype=np.int64)

    def offer(self, row_offset: int, col_offset: int, subtile: np.ndarray) -> None:
        improved_rows = np.flatnonzero(
            subtile.max(1) > self.scores[row_offset : row_offset + len(subtile), -1]
        )
        asset_idx = row_offset + improved_rows
        row_idx = np.arange(len(improved_rows))
        scores = np.hstack([self.scores[asset_idx], subtile[improved_rows]])
        candidate_idx = np.hstack(
            [
                self.chosen[asset_idx],
                np.tile(col_offset + np.arange(subtile.shape[1]), (len(asset_idx), 1)),
            ]
        )
        for rank in range(self.scores.shape[1]):
            best_idx = scores.argmax(1)
            self.scores[asset_idx, rank], self.chosen[asset_idx, rank] = (
                scores[row_idx, best_idx],
                candidate_idx[row_idx, best_idx],
            )
            scores[row_idx, best_idx] = -np.inf

    def table(self) -> pa.Table:
        has_match = np.isfinite(self.scores)
        asset_idx = np.nonzero(has_match)[0]
        partner_idx = self.chosen[has_match]
        common_mask = self.block.present[asset_idx] * self.partners.present[partner_idx]
        return pa.table(
            {
                "asset_id": self.block.ids.take(asset_idx),
                "other_asset_id": self.partners.ids.take(partner_idx),
                "common_days": common_mask.sum(1).astype(np.int32),
                "correlation": _correlate_pairs_stable(
                    self.block.returns[asset_idx],
                    self.partners.returns[partner_idx],
                    common_mask,
                ),
                "rounded": self.scores[has_match],
            }
        )


def best_partners(
    left: ReturnsBlock, right: ReturnsBlock, min_days: int, count: int
) -> pa.Table:
    """For each asset in either block, return the ``count`` most correlated assets in the other block."""
    left_top_k = _TopKAccumulator(left, right, count)
    right_top_k = _TopKAccumulator(right, left, count)
    for row_offset, col_offset, subtile in _iter_subtile_correlations(
        left, right, min_days
    ):
        rounded = subtile.round(TIE_DECIMALS)
        left_top_k.offer(row_offset, col_offset, rounded)
        right_top_k.offer(col_offset, row_offset, rounded.T)
    return pa.concat_tables([left_top_k.table(), right_top_k.table()])


def linked_assets(
    left: ReturnsBlock, right: ReturnsBlock, min_days: int, threshold: float
) -> pa.Table:
    """Return the degree (``links``) and connected component root (``anchor``) of each asset within the tile.

    Edges are pairs with a correlation of at least ``threshold``. Assets with no edges are omitted.
    """
    right_offset = 0 if left is right else len(left.ids)
    ids = left.ids if left is right else pa.concat_arrays([left.ids, right.ids])
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), dtype=np.int64)
    for row_offset, col_offset, subtile in _iter_subtile_correlations(
        left, right, min_days
    ):
        i, j = np.nonzero(subtile >= threshold)
        if len(i):
            i = row_offset + i
            j = right_offset + col_offset + j
            degrees += np.bincount(np.concatenate([i, j]), minlength=len(ids))
            roots = local_component_roots(len(ids), roots[i], roots[j])[roots]
    linked_idx = np.flatnonzero(degrees)
    return pa.table(
        {
            "asset_id": ids.take(linked_idx),
            "anchor": ids.take(roots[linked_idx]),
            "links": degrees[linked_idx],
        }
    )
