from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.operators import components, ranking, upsert
from tidemark.operators.frames import small_frame
from tidemark.operators.skew import with_group_totals
from tidemark.schemas import build_schema

ROW_SCHEMA = build_schema(key="string", first="int", value="int")


def test_upsert_writes_nulls_and_preserves_insert_only_columns_and_unmatched_rows(
    spark,
):
    target_df = small_frame(
        spark, [("a", 1, 1), ("b", None, 2), ("kept", 3, 3), (None, 4, 4)], ROW_SCHEMA
    )
    source_df = small_frame(
        spark, [("a", 9, None), ("b", 9, 2), ("new", 9, 9), (None, 9, 9)], ROW_SCHEMA
    )
    assert_same_rows(
        upsert.upsert(
            target_df, source_df, ["key"], insert_only=["first"], compare=["value"]
        ),
        [
            ("a", 1, None, "CHANGED"),
            ("b", None, 2, "SAME"),
            ("kept", 3, 3, "KEPT"),
            ("new", 9, 9, "INSERTED"),
            (None, 4, 9, "CHANGED"),
        ],
    )


def test_global_row_numbers_are_contiguous_across_partitions(scattered):
    df = scattered.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    numbered_df = ranking.with_global_row_number(df, F.desc("value"))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(numbered_df, [(value, 5000 - value) for value in range(5000)])


def test_global_rank_handles_ties_across_partitions(scattered):
    values = [-2, -1, -1, *[0] * 900, 5, None]
    df = small_frame(scattered, enumerate(values), build_schema(id="int", value="int"))
    ranks_df = (
        ranking.with_global_rank(df, "value", "id").groupBy("value", "rank").count()
    )
    assert_same_rows(
        ranks_df, [(-2, 1, 1), (-1, 2, 2), (0, 4, 900), (5, 904, 1), (None, 905, 1)]
    )


def test_group_totals_distribute_skewed_key_across_partitions(scattered):
    df = scattered.range(9000).withColumn("group", F.when(F.col("id") < 10, "small"))
    totals_df = with_group_totals(
        df, ["group"], "id", size=(F.sum, F.lit(1)), least=(F.min, "id")
    )
    assert_same_rows(
        totals_df.groupBy("group", "size", "least").count(),
        [("small", 10, 0, 10), (None, 8990, 10, 8990)],
    )
    assert (
        max(
            count
            for _, count in totals_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9000 / 3
    )


def test_chunked_window_spans_chunks_but_not_groups(scattered):
    df = scattered.range(100).withColumn("group", F.when(F.col("id") < 90, "large"))

    def build_lag_lead_columns(window):
        return {
            "before": F.lag("id", 3).over(window),
            "after": F.lead("id", 3).over(window),
        }

    for chunk_size in (2, 7):
        actual_df = ranking.with_chunked_window(
            df, ["group"], ["id"], 3, build_lag_lead_columns, chunk_size
        )
        assert_same_rows(
            actual_df,
            df.withColumns(
                build_lag_lead_columns(Window.partitionBy("group").orderBy("id"))
            ),
        )


def test_medians_are_exact_for_odd_even_and_tied_groups(scattered):
    groups = {
        "one": [7],
        "even": [1, 9, 2, 4],
        None: [*[3] * 500, *range(401)],
        "unknown": [None, 5],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    medians_df = ranking.exact_medians(
        small_frame(scattered, pairs, build_schema(key="string", value="int")),
        "key",
        "value",
    )
    assert_same_rows(
        medians_df,
        [("one", 1, 7.0), ("even", 4, 3.0), (None, 901, 3.0), ("unknown", 1, 5.0)],
    )


def test_connected_components_clean_up_intermediate_tables(own_scratch, tmp_path):
    edges_df = own_scratch.range(12).select("id", (F.col("id") + 1).alias("next"))
    assert components.component_roots(edges_df).select("root").distinct().collect() == [
        (0,)
    ]
    assert len(list(tmp_path.iterdir())) == 1


def _brute_force_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    request, session
):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(900, leaf) for leaf in range(700, 1000)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(150)
    ] * 2
    edges_df = small_frame(
        request.getfixturevalue(session), edges, build_schema(a="int", b="int")
    )
    assert_same_rows(components.component_roots(edges_df), _brute_force_roots(edges))
