from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    reference_words,
    generate_text,
    run_sql,
    read_sample_table,
    with_extra_columns,
)
from tests.measuring import measured
from tidemark.llm import bounds, contamination, positional_index, queries, statements


def items(spark, rows):
    return make_documents_df(spark, rows).toDF("item_id", "text")


def brute_force_contamination(rows, benchmark, ngram_size: int = 13) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = reference_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        words = reference_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def test_matches_brute_force_on_edge_cases_repetitive_text_and_threshold_boundary(
    spark,
):
    rng = random.Random(1)
    passage = " ".join(f"q{n}" for n in range(13))
    repetitive_texts = [" ".join(rng.choices("ab", k=400)) for _ in range(12)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(repetitive_texts, 100),
        *[
            (20, f"{generate_text(2, 247)} {passage}"),
            (21, f"{passage.upper()}, {generate_text(2, 248)}"),
            (None, passage),
        ],
        *[
            (22, passage.replace("q3", "x")),
            (22, passage.replace("q9", "x")),
            (23, passage[:-4]),
        ],
    ]
    benchmark = [
        (1, passage),
        (1, passage),
        (10, passage),
        (2, repetitive_texts[0][:120]),
    ]
    benchmark += [(3, "two Words!"), (None, "no id")]
    benchmark += [(4, None), (5, "..."), (6, "never seen anywhere")]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "term", "position", "document", "text_key"
    )
    result_df = contamination.measure_contamination(
        docs, with_extra_columns(items(spark, benchmark), "words", "doc_id")
    )
    expected = brute_force_contamination(rows, benchmark)
    assert {
        doc_id: flagged for doc_id, *_, flagged in expected if doc_id in (20, 21, 22)
    } == {20: True, 21: False, 22: False}
    assert_same_rows(result_df.drop("text_key"), expected)


def test_preserves_uncontaminated_rows(spark):
    clean_rows = [
        (1, "fine"),
        (1, "fine"),
        (2, None),
        (None, "fine too"),
        (3, "shares its id"),
    ]
    docs = with_extra_columns(
        make_documents_df(
            spark, [*clean_rows, (3, "the test question"), (None, "Test question?")]
        ),
        "contaminated",
    )
    result_df = contamination.drop_contaminated(
        docs, items(spark, [(1, "test question")])
    )
    assert_same_rows(result_df, [(*row, "mine", "mine") for row in clean_rows])


@pytest.mark.parametrize(
    ("rows", "benchmark"), [([], [(1, "a b")]), ([(1, "a b")], [])]
)
def test_handles_empty_tables(spark, rows, benchmark):
    assert (
        contamination.drop_contaminated(
            make_documents_df(spark, rows), items(spark, benchmark)
        ).collect()
        == rows
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_proximity_search_allows_inserted_and_swapped_words(
    spark, tmp_path, broadcast_rows
):
    texts = [
        "x a rare c d",
        "a rare so c d",
        "a rare d c",
        "a rare very far c d",
        "a c d a c d",
    ]
    index = positional_index.write_index(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "index")
    )
    phrases = spark.sql("SELECT 7 AS phrase_id, array('a', 'rare', 'c', 'd') AS words")
    matches = positional_index.find_phrases(
        index, phrases, slop=1, broadcast_rows=broadcast_rows
    )
    expected = [(0, 1, 4, True), (1, 0, 4, False), (2, 0, 3, False)]
    assert_same_rows(
        matches.select("document.doc_id", "first", "last", "exact"), expected
    )


def test_shuffles_only_required_postings_when_phrases_exceed_broadcast_limit(
    scattered, tmp_path
):
    rows = [(doc_id, f"{generate_text(doc_id, 2000)} q0 q1 q2") for doc_id in range(10)]
    index = positional_index.write_index(
        make_documents_df(scattered, rows), str(tmp_path / "index")
    )
    words = F.array(
        *(
            F.concat(F.lit("q"), F.floor(F.col("id") / divisor) % 4)
            for divisor in (16, 4, 1)
        )
    )
    phrases = scattered.range(64).select(
        F.col("id").alias("phrase_id"), words.alias("words")
    )
    with measured(scattered) as metrics:
        matches = positional_index.find_phrases(index, phrases, broadcast_rows=10)
    assert_same_rows(
        matches.select("document.doc_id", "phrase_id", "first"),
        [(doc_id, 6, 2000) for doc_id in range(10)],
    )
    assert max(metrics.shuffled) < index.count() / 20


def test_shuffle_join_splits_skewed_key_across_partitions(scattered):
    skewed_df = scattered.range(4000).withColumn("key", F.lit(0))
    lookup_df = scattered.range(2).toDF("key")
    partition_sizes = (
        bounds.join_materialized(skewed_df, lookup_df, "key", limit=1)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 4000
        and max(size for _, size in partition_sizes) < 1000
    )


def test_query_matches_reference_sql_and_brute_force(spark, smallest_folder):
    result_df = queries.benchmark_contamination(spark, smallest_folder)
    assert_same_rows(
        result_df, run_sql(statements.BENCHMARK_CONTAMINATION, smallest_folder)
    )
    expected = brute_force_contamination(
        read_sample_table(smallest_folder, "documents", "doc_id", "text"),
        read_sample_table(smallest_folder, "benchmark", "item_id", "text"),
    )
    assert any(row[2] for row in expected)
    assert_same_rows(
        result_df.drop("items_sha256"),
        [(*row[:3], len(row[3]), row[4]) for row in expected],
    )
