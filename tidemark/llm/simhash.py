"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some value is within half of ``r`` of both. Each
distinct fingerprint therefore emits all its variants within that radius, and a shuffle groups them by variant.
Fingerprints are deduplicated first, so the rows per variant are bounded by the size of the Hamming ball, regardless of
the number of duplicates.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.arrays import flatten_lists, offsets_to_row_indices
from tidemark.llm.batches import temp_column_name, with_computed_columns
from tidemark.llm.bounds import MAX_BROADCAST_ROWS, broadcast_if_small
from tidemark.llm.words import WHITESPACE_PATTERN, word_array
from tidemark.operators.components import with_component
from tidemark.operators.skew import SALT_BUCKETS, with_group_totals

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# A Hamming ball has 2,081 points at radius 2 and 43,745 at radius 3.
_MAX_SUPPORTED_DISTANCE = 4


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased, and repeated shingles count each time. A text shorter
    than a shingle counts as one shingle. A null text or one with no words has fingerprint 0.
    """
    words_col = temp_column_name()

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ",
                *(F.get(words_col, start + offset) for offset in range(shingle_words)),
            )
        )

    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words_col) - shingle_words, F.lit(0))
    )
    hashes = F.when(F.size(words_col) > 0, F.transform(starts, hash_shingle))
    tokenized = docs.withColumn(
        words_col, word_array(F.col("text"), WHITESPACE_PATTERN)
    )
    return with_computed_columns(
        tokenized,
        hashes,
        "fingerprint long",
        lambda hash_lists: [_compute_simhashes(hash_lists)],
    ).drop(words_col)


def _compute_simhashes(hash_lists: pa.Array) -> np.ndarray:
    """Compute a SimHash for each list of shingle hashes by bitwise majority vote.

    Votes are counted one byte at a time, by multiplying each text's byte histogram by the bits of the 256 byte values.
    """
    hashes, offsets = flatten_lists(hash_lists)
    n_texts = len(hash_lists)
    bin_offsets = offsets_to_row_indices(offsets) * 256
    bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    votes = [
        np.bincount(
            bin_offsets + (hashes >> shift & 255), minlength=n_texts * 256
        ).reshape(n_texts, 256)
        @ bits
        for shift in range(0, 64, 8)
    ]
    majority = 2 * np.hstack(votes) > np.diff(offsets)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified (``fingerprint``, ``partner``) edges that connect all fingerprints within ``max_distance`` bits.

    Among fingerprints that share a variant, any within ``max_distance // 2`` bits of it is close enough to all the
    others. Linking them to the smallest such fingerprint gives the same connected components as comparing all pairs.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    bit_flips = [
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    fingerprint = F.col("fingerprint")

    def hamming_distance(other_col: str) -> Column:
        return F.bit_count(fingerprint.bitwiseXOR(F.col(other_col)))

    fingerprint_masks = (
        fingerprints.select(fingerprint)
        .distinct()
        .select(fingerprint, F.explode(F.lit(masks)).alias("mask"))
    )
    variants = fingerprint_masks.select(
        fingerprint, fingerprint.bitwiseXOR(F.col("mask")).alias("variant")
    )
    eligible_partner = F.when(
        hamming_distance("variant") <= max_distance // 2, fingerprint
    )
    pairs = variants.select(
        fingerprint,
        F.min(eligible_partner).over(Window.partitionBy("variant")).alias("partner"),
    )
    return (
        pairs.filter(fingerprint != F.col("partner"))
        .distinct()
        .filter(hamming_distance("partner") <= max_distance)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts with no words are grouped like any others. Duplicate rows are preserved. Rows with a null id are grouped but
    cannot supply the ``component_id``, so it is null for a group of only such rows. Other columns are ignored.
    """
    fingerprints = with_simhash(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = scratch.materialize(fingerprints).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALT_BUCKETS))
    )
    salted_min_ids = fingerprints.groupBy("fingerprint", "salt").agg(
        F.min("doc_id").alias("least_id")
    )
    components = with_component(
        salted_min_ids,
        "fingerprint",
        find_fingerprint_edges(fingerprints, max_distance),
        "group",
    )
    component_ids = with_group_totals(
        components, ["group"], "least_id", component_id=(F.min, "least_id")
    )
    return fingerprints.join(component_ids, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept if that id is the
    minimum of any group, and all dropped otherwise. Rows with a null id cannot be distinguished by id and are kept.

    The texts are shuffled only if there are too many ids to remove for a broadcast join.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    should_keep = F.coalesce(
        F.bool_or(F.col("doc_id") == F.col("component_id")), F.lit(True)
    )
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    id_stats = groups.groupBy(F.col("doc_id").alias(key_col)).agg(
        should_keep.alias("stays"), F.count("*").alias("rows")
    )
    duplicate_ids = scratch.materialize(
        id_stats.filter(~F.col("stays") | (F.col("rows") > 1))
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(ids.select(key_col), MAX_BROADCAST_ROWS)
        return docs.join(join_keys, F.col("doc_id").eqNullSafe(F.col(key_col)), how)

    unique_docs = filter_docs_by_id(duplicate_ids, "left_anti")
    if duplicate_ids.filter("stays").isEmpty():
        return unique_docs
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    ranked_docs = filter_docs_by_id(
        duplicate_ids.filter("stays"), "left_semi"
    ).withColumn(row_number_col, F.row_number().over(dedup_window))
    return unique_docs.union(
        ranked_docs.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )
