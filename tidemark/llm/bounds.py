"""Helpers that bound the size of broadcasts and model training samples."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import salted_join

MAX_BROADCAST_ROWS = 1_000_000

# The Bloom filter allocates one 64-bit word per term, up to this limit (32 MB).
_MAX_BLOOM_FILTER_WORDS = 1 << 22


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by the hash of ``key``. Intended for narrow rows."""
    return df.orderBy(F.xxhash64(key), key).limit(limit)


def broadcast_if_small(materialized_df: DataFrame, limit: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``limit`` rows. Larger tables are shuffled."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= limit
        else materialized_df
    )


def join_materialized(
    df: DataFrame, materialized_df: DataFrame, join_key: str, limit: int
) -> DataFrame:
    """Inner join ``df``, which may be skewed on ``join_key``, with a narrow, materialized table.

    Uses a broadcast join if that table has at most ``limit`` rows, and a salted shuffle join otherwise.
    """
    if materialized_df.count() <= limit:
        return df.join(F.broadcast(materialized_df), join_key)
    return salted_join(df, materialized_df, [join_key], df.columns)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, limit: int) -> DataFrame:
    """Filter ``df`` with a broadcast semi join if the materialized ``keys_df`` has at most ``limit`` rows.

    This is only an optimisation to shrink a later shuffle, so it must be followed by an exact join.
    """
    if keys_df.count() <= limit:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return df


class TermBloomFilter:
    """A size-bounded Bloom filter over the ``term`` column of a materialized table.

    Tasks use it to drop most words before a shuffle. An exact join must follow; false positives only add to its cost.
    """

    def __init__(self, terms_df: DataFrame) -> None:
        self._words = np.zeros(
            min(terms_df.count() + 1, _MAX_BLOOM_FILTER_WORDS), np.int64
        )
        bit_index = F.crc32(F.col("term").cast("binary")) % (64 * len(self._words))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        word_indices, masks = (
            terms_df.groupBy(F.shiftright(bit_index, 6))
            .agg(F.bit_or(mask))
            .toArrow()
            .columns
        )
        self._words[word_indices.to_numpy()] = masks.to_numpy()

    def passes(self, terms: pa.Array) -> np.ndarray:
        encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        bit_indices = np.fromiter(map(zlib.crc32, encoded), np.int64, len(encoded)) % (
            64 * len(self._words)
        )
        return self._words[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
