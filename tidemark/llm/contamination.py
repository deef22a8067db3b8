"""Detect and remove training documents that contain benchmark passages.

A benchmark has ``item_id`` and ``text`` columns. Its items are split into sliding word windows (n-grams), which are
looked up in a positional index of the corpus. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm import positional_index
from tidemark.llm.batches import temp_column_name
from tidemark.llm.bounds import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_materialized,
)
from tidemark.llm.words import word_array

WINDOW_WORDS = 13

# A document is contaminated if at least 1 in N of its words is part of a benchmark passage.
MAX_WORDS_PER_HIT = 20


def build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Split benchmark items into windows with ``item_id``, ``words`` and a ``phrase_id`` shared by identical windows.

    An item shorter than ``window_words`` produces one window. Items with no words or null text produce none.
    """
    items_df = benchmark_df.select(
        "item_id", word_array(F.col("text")).alias("all_words")
    ).filter(F.size("all_words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - window_words + 1, F.lit(1))
    )
    words = F.explode(
        F.transform(starts, lambda start: F.slice("all_words", start, window_words))
    )
    windows_df = items_df.select("item_id", words.alias("words")).distinct()
    return windows_df.withColumn("phrase_id", F.unhex(F.md5(F.concat_ws(" ", "words"))))


def find_benchmark_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return each window match with ``document``, ``item_id``, ``first`` and ``last`` word positions, and ``exact``.

    ``slop`` also allows matches with inserted or swapped words; see ``positional_index.find_phrases``.
    """
    windows_df = scratch.materialize(
        build_benchmark_windows(benchmark_df, window_words)
    )
    matches_df = positional_index.find_phrases(
        index_df, windows_df.select("phrase_id", "words").distinct(), slop
    )
    item_matches_df = join_materialized(
        matches_df, windows_df.drop("words"), "phrase_id", MAX_BROADCAST_ROWS
    )
    return item_matches_df.select("document", "item_id", "first", "last", "exact")


def measure_contamination_from_index(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
) -> DataFrame:
    """Like ``measure_contamination``, but use a prebuilt index that can be reused across benchmarks."""
    matches_df = find_benchmark_matches(index_df, benchmark_df, window_words, slop)
    hit_positions_df = matches_df.select(
        "document", F.explode(F.sequence("first", "last")).alias("position")
    )
    hits_df = hit_positions_df.groupBy("document").agg(
        F.count_distinct("position").alias("n_hit")
    )
    items_df = matches_df.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    stats_df = (
        positional_index.count_document_words(index_df)
        .join(hits_df, "document", "left")
        .join(items_df, "document", "left")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return stats_df.select(
        "document.*",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * max_words_per_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

    ``n_hit`` counts the words covered by any window match, and ``item_ids`` lists the matching benchmark items.
    Rows with the same id and text count as one document; different texts with the same id or a null id are evaluated
    separately. Null and empty texts have no words and are never contaminated. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. Duplicate items count once, an empty benchmark matches nothing, and
    other columns in both inputs are ignored.
    """
    with scratch.temporary_folder(docs_df.sparkSession) as path:
        index_df = positional_index.write_index(docs_df, path)
        return scratch.materialize(
            measure_contamination_from_index(
                index_df, benchmark_df, window_words, slop, max_words_per_hit
            )
        )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
) -> DataFrame:
    """Drop the documents flagged by ``measure_contamination``. Other rows, including duplicates, are unchanged."""
    key_col = temp_column_name()
    flagged_df = measure_contamination(
        docs_df, benchmark_df, window_words, slop, max_words_per_hit
    ).filter("contaminated")
    flagged_df = scratch.materialize(
        flagged_df.select(positional_index.document_key().alias(key_col))
    )
    join_key = F.struct("doc_id", positional_index.text_key().alias("text_key"))
    return docs_df.join(
        broadcast_if_small(flagged_df, MAX_BROADCAST_ROWS),
        join_key == F.col(key_col),
        "left_anti",
    )
