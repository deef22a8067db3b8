from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
    with_extra_columns,
)
from tidemark.llm import queries, search, statements
from tidemark.llm.block_max_wand import ScoredPostingLists


def brute_force_search(rows, query: str, k: int) -> list[tuple[int, float]]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())

    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if doc_id is not None
    ]
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)
    doc_freqs = {
        term: sum(term in counts for _, counts in docs)
        for term in sorted(set(tokenize(query)))
    }

    def bm25_score(counts: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return sum(
            math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
            * counts[term]
            * 2.2
            / (counts[term] + length_norm)
            for term, n in doc_freqs.items()
        )

    scores = [(doc_id, bm25_score(counts)) for doc_id, counts in docs]
    return sorted((hit for hit in scores if hit[1]), key=lambda hit: (-hit[1], hit[0]))[
        :k
    ]


def make_random_posting_lists(
    seed: int, n_docs: int, levels: int
) -> tuple[np.ndarray, ScoredPostingLists]:
    """Return a term-document impact matrix and its posting lists. Rarer terms have higher impacts."""
    rng = np.random.default_rng(seed)
    ranks = np.arange(1, 301)[:, None]
    present = rng.random((300, n_docs)) < 1 / ranks
    impacts = (
        present * rng.integers(1, levels + 1, present.shape) * np.ceil(np.log1p(ranks))
    )
    terms, docs = np.nonzero(impacts)
    return impacts, ScoredPostingLists(
        n_docs, np.bincount(terms, minlength=300), docs, impacts[terms, docs]
    )


@pytest.mark.parametrize(("n_docs", "levels"), [(1, 5), (7, 1), (500, 1), (3001, 1000)])
def test_pruning_preserves_top_k_hits_and_ties(n_docs, levels):
    impacts, postings = make_random_posting_lists(n_docs, n_docs, levels)
    rng = np.random.default_rng(0)
    for n_terms, k, min_score in zip(
        rng.integers(0, 120, 150),
        rng.integers(1, 30, 150),
        rng.integers(1, 8 * levels, 150),
    ):
        terms = rng.choice(150, n_terms, replace=False)
        scores = impacts[terms].sum(axis=0)
        threshold = max(min_score, np.sort(scores)[-k] if n_docs >= k else 0)
        assert dict(zip(*postings.top(terms, k, min_score))) == {
            doc: scores[doc] for doc in np.flatnonzero(scores >= threshold)
        }


def test_pruning_skips_most_matching_documents():
    impacts, postings = make_random_posting_lists(1, 20_000, 1000)
    terms = np.array([0, 1, 2, 5, 40, 200])
    postings.top(terms, 10)
    assert postings.n_scored < 0.05 * np.count_nonzero(impacts[terms].sum(axis=0))


def test_search_matches_brute_force_across_shards_and_query_blocks(scattered, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n, 5 + n)) for n in range(80)),
        *((300 - n, "tied copy") for n in range(9)),
    ]
    query_texts = {
        1: generate_text(7, 12),
        2: "TIED, copy!",
        3: "one one ONE",
        4: generate_text(1, 3000),
        None: "another äö",
    }
    unmatched_queries = [(5, None), (6, ""), (7, "unheard")]
    docs_df = with_extra_columns(make_documents_df(scattered, rows), "terms", "score")
    index_df = search.write_index(docs_df, str(tmp_path / "index"), shard_bytes=500)
    queries_df = make_documents_df(
        scattered, [*query_texts.items(), (2, "copy"), *unmatched_queries]
    ).toDF("query_id", "text")
    hits_df = search.search(
        index_df, with_extra_columns(queries_df, "terms", "block"), k=4, block_terms=400
    )
    hits = hits_df.orderBy("rank").collect()
    assert index_df.count() > 20 and {row.query_id for row in hits} == set(query_texts)
    for query_id, query in query_texts.items():
        actual = [
            (row.rank, row.doc_id, pytest.approx(row.score, 1e-5))
            for row in hits
            if row.query_id == query_id
        ]
        assert actual == [
            (rank, *hit)
            for rank, hit in enumerate(brute_force_search(rows, query, 4), 1)
        ]


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, "word")])],
)
def test_empty_corpus_or_query_set_returns_no_hits(spark, rows, asked):
    queries_df = make_documents_df(spark, asked).toDF("query_id", "text")
    assert (
        search.search_documents(make_documents_df(spark, rows), queries_df).collect()
        == []
    )


def test_similar_documents_query_matches_sql(spark, sample_folder):
    expected = run_sql(statements.SIMILAR_DOCUMENTS, sample_folder)
    assert_same_rows(queries.similar_documents(spark, sample_folder), expected)
