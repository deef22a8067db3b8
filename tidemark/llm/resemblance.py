"""MinHash clustering of near-duplicate texts that share most of their word shingles.

A few edits can move a SimHash fingerprint beyond any Hamming radius that is cheap to search, but barely change the
Jaccard similarity of the shingles. See Broder, "On the resemblance and containment of documents" (1997).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.arrays import to_list_array, flatten_lists
from tidemark.llm.batches import with_computed_columns
from tidemark.operators.components import component_roots
from tidemark.operators.skew import salted_join

_SHINGLE_WORDS = 3
_HASHES, _BAND_HASHES = 64, 4


def find_duplicate_clusters(df: DataFrame, min_similarity: float) -> DataFrame:
    """Map each ``row`` that has an exact or near duplicate to ``family``, the minimum row in its connected component.

    ``row`` must be unique, and ``text`` must be words separated by single spaces. Two texts are near duplicates if the
    fraction of matching signature values is at least ``min_similarity``. This fraction estimates the Jaccard
    similarity of their shingles.
    """
    with scratch.workspace(df.sparkSession) as materialize:
        signatures = materialize(_compute_minhash_signatures(df))
        candidates = materialize(_find_candidate_pairs(signatures)).join(
            signatures, "row"
        )
        signature_pairs = salted_join(
            candidates, signatures.toDF("hub", "other"), ["hub"], ["row"]
        )
        hash_matches = F.array_remove(
            F.zip_with("signature", "other", lambda left, right: left == right), False
        )
        roots = component_roots(
            signature_pairs.filter(
                F.size(hash_matches) >= min_similarity * _HASHES
            ).select("row", "hub")
        )
    return roots.union(roots.select("root", "root").distinct()).toDF("row", "family")


def _compute_minhash_signatures(df: DataFrame) -> DataFrame:
    """Compute each row's MinHash signature. A text shorter than a shingle, even if empty, counts as one shingle."""
    multipliers = np.random.PCG64(0).random_raw(_HASHES) | np.uint64(1)

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + offset) for offset in range(_SHINGLE_WORDS))
        )

    def compute_min_hashes(hash_lists: pa.Array):
        hashes, offsets = flatten_lists(hash_lists)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes.view(np.uint64) * multiplier, offsets[:-1])
                for multiplier in multipliers
            ],
            axis=1,
        )
        return [
            to_list_array(
                min_hashes.astype(np.int32).ravel(), np.arange(len(offsets)) * _HASHES
            )
        ]

    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - _SHINGLE_WORDS, F.lit(0))
    )
    tokenized = df.select("row", F.split("text", " ").alias("words"))
    return with_computed_columns(
        tokenized,
        F.transform(starts, hash_shingle),
        "signature array<int>",
        compute_min_hashes,
    ).drop("words")


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each ``row`` with the minimum row (``hub``) in each of its LSH buckets.

    This yields O(n) pairs for n duplicates instead of O(n^2).
    """
    starts = range(1, _HASHES + 1, _BAND_HASHES)
    bands = F.array(
        *(
            F.xxhash64(F.lit(start), F.slice("signature", start, _BAND_HASHES))
            for start in starts
        )
    )
    row_bands = signatures.select("row", F.explode(bands).alias("band"))
    buckets = (
        row_bands.groupBy("band")
        .agg(F.min("row").alias("hub"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    pairs = salted_join(row_bands, buckets, ["band"], ["row"])
    return pairs.filter(F.col("row") != F.col("hub")).select("row", "hub").distinct()
