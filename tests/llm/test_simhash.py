from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_extra_columns,
)
from tidemark.llm import queries, simhash
from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_duplicate_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 2)
    )
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


@pytest.mark.parametrize("distance", range(5))
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng, fingerprints = random.Random(distance), [0, 2**63, 2**64 - 1]
    for _ in range(120):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    fingerprints_df = small_frame(
        spark,
        [(fingerprint,) for fingerprint in fingerprints],
        build_schema(fingerprint="bigint"),
    )
    edges = simhash.find_fingerprint_edges(fingerprints_df, distance).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_edge_cases_and_transitive_near_duplicates_match_brute_force(spark):
    near_duplicates = [
        (100 - n, f"{generate_text(5, 1500)} {generate_text(6, 2 * n)}")
        for n in range(30)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        (200, "two\tWORDS\n"),
        (201, "a b c d"),
    ]
    expected = brute_force_duplicate_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    groups_df = simhash.find_near_duplicate_groups(
        with_extra_columns(
            make_documents_df(spark, rows), "fingerprint", "component_id", "salt"
        )
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, to_signed_int64(fingerprint), component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "same text"),
        (1, "Same  text"),
        (1, "Same  text"),
        (2, "other"),
        (None, "no id"),
        (5, None),
        (4, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_extra_columns(make_documents_df(spark, rows), "leads", "fingerprint")
    )
    expected = [(1, "Same  text"), (2, "other"), (None, "no id"), (4, "")]
    assert_same_rows(
        deduplicated_df, [(*row, "mine", "mine", "mine") for row in expected]
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_skewed_duplicate_group_is_spread_across_partitions(scattered):
    docs_df = scattered.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("the same page again").alias("text")
    )
    partition_counts = (
        simhash.find_near_duplicate_groups(docs_df)
        .groupBy(F.spark_partition_id(), "component_id")
        .count()
        .collect()
    )
    assert {row.component_id for row in partition_counts} == {0} and max(
        row["count"] for row in partition_counts
    ) < 6000 / 3


def test_near_duplicate_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_duplicate_groups(
        read_sample_table(sample_folder, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_copy_groups(spark, sample_folder),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
