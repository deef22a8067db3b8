"""Positional inverted index with phrase and proximity search, implemented entirely with DataFrame operations.

The index is partitioned by document: each task writes the postings for the texts it reads, clustered by term. Building
it requires no shuffle, and the posting list of a very frequent term is spread across all files.

A search starts from the posting list of each phrase's rarest term, shifted by the term's offset in the phrase. It
intersects that with the list of the second rarest, then checks the other terms against the few remaining candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.bounds import MAX_BROADCAST_ROWS, join_materialized, prefilter_by_keys
from tidemark.llm.words import word_array

_MATCH_KEY_COLUMNS = ["document", "phrase_id", "start"]


def text_key() -> Column:
    """Return a hash of the text, used to distinguish documents with duplicate or null ids."""
    return F.hash(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return the document's composite key as a struct, so that joins on it are null-safe."""
    return F.struct("doc_id", "text_key").alias("document")


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write one posting per word to ``path``, which must not exist yet, and return the index.

    Postings have ``term``, ``doc_id``, ``text_key`` and a zero-based ``position``. A text with no words produces one
    posting with a null term and position, so every document appears in the index.
    """
    keyed_docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    words = F.posexplode_outer(word_array(F.col("text"))).alias("position", "term")
    postings = keyed_docs.select("doc_id", "text_key", words)
    # Sort by the term's hash instead of the term itself so that Spark can use radix sort.
    postings.sortWithinPartitions(F.hash("term")).write.parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def count_document_words(index: DataFrame) -> DataFrame:
    """Return ``document`` and ``n_words`` for every indexed document."""
    last_positions = index.groupBy("doc_id", "text_key").agg(
        F.max("position").alias("last")
    )
    return last_positions.select(
        document_key(),
        F.coalesce(F.col("last") + 1, F.lit(0)).cast("long").alias("n_words"),
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find all occurrences of ``phrases``, each of which has a unique ``phrase_id`` and an array of ``words``.

    Each word may be up to ``slop`` positions from its expected position relative to the phrase's rarest word. Each
    match has its ``document``, the ``phrase_id``, the positions of its ``first`` and ``last`` word, and an ``exact``
    flag. Overlapping matches are all returned; an empty phrase never matches.

    Term and candidate tables are broadcast up to ``broadcast_rows`` rows; larger ones use a salted join. Phrases have
    far fewer distinct terms than rows, so even then the shuffle is mostly limited to the posting lists they need.
    """
    with scratch.workspace(index.sparkSession) as materialize:

        def prefilter(postings: DataFrame, source: DataFrame, key: str) -> DataFrame:
            return prefilter_by_keys(
                postings, materialize(source.select(key).distinct()), broadcast_rows
            )

        def match_terms(
            candidates: DataFrame, terms: DataFrame, postings: DataFrame
        ) -> DataFrame:
            expected = join_materialized(candidates, terms, "phrase_id", broadcast_rows)
            return _match_expected_terms(
                expected, prefilter(postings, terms, "term"), slop
            )

        words = F.posexplode("words").alias("offset", "term")
        terms = phrases.select("phrase_id", F.size("words").alias("length"), words)
        term_counts = materialize(
            prefilter(index, terms, "term").groupBy("term").count()
        )
        terms = materialize(
            _rank_terms_by_rarity(
                join_materialized(terms, term_counts, "term", broadcast_rows)
            )
        )
        rarest, second_rarest = (
            terms.filter(F.col("rarity") == F.least(F.lit(rarity), "length"))
            for rarity in (1, 2)
        )

        anchors = join_materialized(
            prefilter(index, rarest, "term"), rarest, "term", broadcast_rows
        )
        candidates = anchors.select(
            document_key(),
            "phrase_id",
            (F.col("position") - F.col("offset")).alias("start"),
        )
        candidates = materialize(
            match_terms(candidates, second_rarest, index)
            .select(_MATCH_KEY_COLUMNS)
            .distinct()
        )
        term_matches = match_terms(
            candidates, terms, prefilter(index, candidates, "document.text_key")
        )
        return scratch.materialize(_filter_complete_matches(term_matches, slop))


def _rank_terms_by_rarity(term_counts: DataFrame) -> DataFrame:
    """Rank each phrase's terms, rarest first. Drop phrases that contain a term missing from the corpus."""
    phrase_window = Window.partitionBy("phrase_id")
    rarity = F.row_number().over(phrase_window.orderBy("count", "offset"))
    ranked_terms = term_counts.withColumns(
        {"rarity": rarity, "n_known": F.count("*").over(phrase_window)}
    )
    return ranked_terms.filter(F.col("n_known") == F.col("length")).drop(
        "count", "n_known"
    )


def _match_expected_terms(
    expected: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the expected terms that match a posting, with ``shift`` as the offset from the expected position."""
    max_shift = F.when(F.col("rarity") == 1, 0).otherwise(slop)
    expected = expected.withColumn(
        "shift", F.explode(F.sequence(-max_shift, max_shift))
    )
    expected = expected.withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
    return expected.join(
        postings.select(document_key(), "position", "term"),
        ["document", "position", "term"],
        "left_semi",
    )


def _filter_complete_matches(term_matches: DataFrame, slop: int) -> DataFrame:
    """Keep the candidates where every word matched, using the match closest to each word's expected position."""
    if slop:
        nearest = F.min(F.struct(F.abs("shift").alias("shift"), "position")).alias(
            "nearest"
        )
        term_matches = (
            term_matches.groupBy(*_MATCH_KEY_COLUMNS, "length", "offset")
            .agg(nearest)
            .select(*_MATCH_KEY_COLUMNS, "length", "nearest.*")
        )
    spans = term_matches.groupBy(*_MATCH_KEY_COLUMNS, "length").agg(
        F.count("*").alias("n_found"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.bool_and(F.col("shift") == 0).alias("exact"),
    )
    return spans.filter(F.col("n_found") == F.col("length")).select(
        "document", "phrase_id", "first", "last", "exact"
    )
