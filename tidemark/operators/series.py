"""Batch asset time series into NumPy for recurrences and linear algebra that SQL cannot express.

A staged asset has at most one row per day, so a whole series fits in one row of a DataFrame at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_series(
    df: DataFrame, columns: Iterable[str], *aggregates: Column
) -> DataFrame:
    """Return one row per asset with ``date`` and ``columns`` as date-ordered arrays, plus any ``aggregates``."""
    names = ("date", *columns)
    grouped_df = df.groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct(*names))).alias("days"), *aggregates
    )
    return grouped_df.withColumns({name: F.col("days")[name] for name in names}).drop(
        "days"
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], count: int = 100
) -> Iterator[pa.RecordBatch]:
    """Concatenate every ``count`` batches into one, keeping task memory bounded."""
    while buffered := list(islice(batches, count)):
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def chunk_by_length(
    batches: Iterable[pa.RecordBatch], column: str, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks of similar-length series, longest first, of at most ``max_cells`` when padded."""
    for batch in batches:
        lengths = batch[column].value_lengths().to_numpy()
        remaining_indices = np.argsort(-lengths, kind="stable")
        while len(remaining_indices):
            chunk_indices, remaining_indices = np.split(
                remaining_indices, [max(1, max_cells // lengths[remaining_indices[0]])]
            )
            yield batch.take(chunk_indices)


def sequence_mask(series: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the non-padding cells in the ``pad_series`` matrix."""
    lengths = series.value_lengths().to_numpy()
    return np.arange(lengths.max(initial=0)) < lengths[:, None]


def pad_series(series: pa.ListArray, fill_value: float) -> np.ndarray:
    """Return a matrix with one series per row, right-padded with ``fill_value``. Nulls become NaN."""
    mask = sequence_mask(series)
    matrix = np.full(mask.shape, fill_value)
    matrix[mask] = series.flatten().to_numpy(zero_copy_only=False)
    return matrix


def sum_over_tasks(
    df: DataFrame,
    compute_statistics: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray | None:
    """Sum the vectors yielded by ``compute_statistics`` across all tasks, or return None if there are none.

    Each task computes a partial sum and Spark combines them, so only one vector is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute_statistics(batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"cell": np.arange(total.size), "value": total})

    cell_sums = sorted(
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    return np.array([value for _, value in cell_sums]) if cell_sums else None
