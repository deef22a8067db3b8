"""Estimate the disclosure risk of ordinary words from their corpus-wide co-occurrence with protected entities.

Masking an address is ineffective if a rare word that always co-occurs with it remains. An entity ``c`` has information
content ``IC(c) = -log p(c)``, of which a term ``t`` reveals ``PMI(c, t) = log(p(c, t) / (p(c) p(t)))``. The ratio
``PMI / IC`` is the term's disclosure risk: 0 if it is independent of the entity, 1 if it implies the entity. Based on
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).

Probabilities are fractions of rows, and a term co-occurs with an entity in any row containing both, at any distance.
Words inside an identifier are masked along with it, so they are excluded from all counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.arrays import (
    to_list_array,
    count_pairs,
    flatten_bytes,
    factorize,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from tidemark.llm.batches import map_chunks
from tidemark.llm.bounds import TermBloomFilter
from tidemark.llm.identifiers import (
    IDENTIFIER_KINDS,
    IdentifierKind,
    Mention,
    find_mentions,
)
from tidemark.llm.resemblance import find_duplicate_clusters
from tidemark.llm.words import Words, normalize_text, split_words
from tidemark.operators.skew import salted_join

REMOVED = "[REDACTED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifier kinds to protect and the thresholds for redaction.

    A term is revealing if its disclosure risk for any entity exceeds ``max_disclosure``. A rare word can appear to
    imply an address by chance, so the term and the entity must also co-occur in at least ``min_contexts`` rows. Rows
    whose word-shingle similarity reaches ``copy_resemblance`` are near-duplicates, and each duplicate cluster counts
    once towards that minimum.

    A revealing term is generalised to its first ``stem_letters`` letters if that stem's disclosure risk is at most
    ``max_stem_disclosure``, and is redacted otherwise.

    Up to ``broadcast_terms`` revealing terms are broadcast. Larger sets use a shuffle join, with the same result.
    """

    kinds: tuple[IdentifierKind, ...] = IDENTIFIER_KINDS
    max_disclosure: float = 0.95
    max_stem_disclosure: float = 0.5
    min_contexts: int = 3
    copy_resemblance: float = 0.7
    stem_letters: int = 3
    broadcast_terms: int = 200_000


def tokenize_with_offsets(texts: pa.Array) -> Words:
    """Split texts into case-folded words, with ``starts`` and ``ends`` as code point offsets within each text."""
    texts = normalize_text(texts)
    words, (data, byte_offsets) = split_words(texts), flatten_bytes(texts)
    code_points_before = sizes_to_offsets(data & 0xC0 != 0x80)
    row_starts = np.repeat(
        code_points_before[byte_offsets[:-1]], np.diff(words.offsets)
    )
    return words._replace(
        starts=code_points_before[words.starts] - row_starts,
        ends=code_points_before[words.ends] - row_starts,
    )


def find_revealing_terms(
    docs_df: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return a materialized table of each revealing ``term``, its maximum ``disclosure`` and its ``replacement``.

    Only ``text`` is read, and a null counts as a row with no words. Entities are persisted only as hashes.
    """
    texts_df = docs_df.select("text")
    with scratch.workspace(docs_df.sparkSession) as materialize:
        n_rows = texts_df.count()
        mention_rows_df = materialize(_find_rows_with_mentions(texts_df, policy))
        recurring_df = materialize(_with_recurring_entities(mention_rows_df, policy))
        pairs_df = materialize(
            _count_co_occurrences(
                recurring_df,
                find_duplicate_clusters(recurring_df, policy.copy_resemblance),
                policy,
            )
        )
        candidates_df = materialize(
            _find_candidate_terms(pairs_df, mention_rows_df, n_rows, policy)
        )
        risks_df = materialize(
            _compute_disclosure_risks(
                pairs_df,
                _compute_doc_frequencies(
                    texts_df, TermBloomFilter(candidates_df), policy
                ),
                n_rows,
            )
        )
        return scratch.materialize(_with_replacements(risks_df, policy))


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_letters), F.lit("*"))


def _terms(policy: RedactionPolicy) -> Column:
    """Explode the space-separated ``text`` column into one ``term`` row per distinct word and stem."""
    words = F.array_distinct(F.array_remove(F.split("text", " "), ""))
    terms = F.flatten(
        F.transform(words, lambda word: F.array(word, _stem(word, policy)))
    )
    return F.explode(F.array_distinct(terms)).alias("term")


def _extract_words_outside_mentions(
    texts: pa.Array, mentions_by_row: Mapping[int, list[Mention]]
) -> tuple[pa.Array, np.ndarray]:
    """Return the case-folded words that do not overlap a mention, along with their row offsets."""
    words = tokenize_with_offsets(texts)
    keep_mask = np.ones(len(words.values), bool)
    for row, mentions in mentions_by_row.items():
        row_start, row_end = words.offsets[row : row + 2]
        span_starts = np.searchsorted(
            words.ends[row_start:row_end],
            [mention.start for mention in mentions],
            "right",
        )
        span_ends = np.searchsorted(
            words.starts[row_start:row_end], [mention.end for mention in mentions]
        )
        for start, end in zip(row_start + span_starts, row_start + span_ends):
            keep_mask[start:end] = False
    return words.values.filter(keep_mask), sizes_to_offsets(keep_mask)[words.offsets]


def _find_rows_with_mentions(texts_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return rows containing an identifier: a ``row`` id, distinct hashed ``entities`` and other words as ``text``."""

    def extract_entities_and_text(chunk: pa.RecordBatch):
        mentions_by_row = find_mentions(chunk["text"], policy.kinds)
        matched_texts = chunk["text"].take(pa.array(mentions_by_row, pa.int64()))
        words, offsets = _extract_words_outside_mentions(
            matched_texts, dict(enumerate(mentions_by_row.values()))
        )
        entities = [
            sorted({mention.entity for mention in mentions})
            for mentions in mentions_by_row.values()
        ]
        return entities, pc.binary_join(
            to_list_array(words.cast(pa.string()), offsets), " "
        )

    mention_rows_df = map_chunks(
        texts_df,
        "text",
        "entities array<string>, text string",
        extract_entities_and_text,
    )
    entity_hashes = F.transform("entities", lambda entity: F.unhex(F.sha2(entity, 256)))
    return mention_rows_df.withColumns(
        {"entities": entity_hashes, "row": F.monotonically_increasing_id()}
    )


def _with_recurring_entities(
    mention_rows_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Keep ``entities`` found in at least ``min_contexts`` rows, with row count ``n_entity``. Drop rows with none."""
    mentions_df = mention_rows_df.select("row", F.explode("entities").alias("entity"))
    entity_counts_df = mentions_df.groupBy("entity").agg(F.count("*").alias("n_entity"))
    recurring_df = salted_join(
        mentions_df,
        entity_counts_df.filter(F.col("n_entity") >= policy.min_contexts),
        ["entity"],
        ["row"],
    )
    row_entities_df = recurring_df.groupBy("row").agg(
        F.collect_list(F.struct("entity", "n_entity")).alias("entities")
    )
    return mention_rows_df.drop("entities").join(row_entities_df, "row")


def _count_co_occurrences(
    recurring_df: DataFrame, clusters_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``term``, ``n_both`` and ``n_entity`` for entity-word and entity-stem pairs that meet ``min_contexts``.

    Rows with no near-duplicate share a null ``family``, so they are partially aggregated before the shuffle. The
    shuffle key includes both entity and term, which avoids skew even when most rows mention the same entity.
    """
    terms_df = recurring_df.join(clusters_df, "row", "left").select(
        "entities", "family", _terms(policy)
    )
    pairs_df = terms_df.select(F.inline("entities"), "term", "family")
    cluster_counts_df = pairs_df.groupBy("entity", "n_entity", "term", "family").agg(
        F.count("*").alias("n")
    )
    n_contexts = F.sum(F.when(F.isnull("family"), F.col("n")).otherwise(1)).alias(
        "evidence"
    )
    pair_counts_df = cluster_counts_df.groupBy("entity", "n_entity", "term").agg(
        F.sum("n").alias("n_both"), n_contexts
    )
    return (
        pair_counts_df.filter(F.col("evidence") >= policy.min_contexts)
        .select("term", "n_both", "n_entity")
        .distinct()
    )


def _compute_disclosure_risks(
    pairs_df: DataFrame, frequencies_df: DataFrame, n_rows: int
) -> DataFrame:
    """Compute the maximum ``disclosure`` over all entities for each ``term`` in ``frequencies_df``."""
    information_content = F.log(float(n_rows) / F.col("n_entity"))
    pmi = F.log(F.col("n_both") / F.col("n_term")) + information_content
    grouped_by_term = pairs_df.join(frequencies_df, "term").groupBy("term")
    return grouped_by_term.agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )


def _find_candidate_terms(
    pairs_df: DataFrame,
    mention_rows_df: DataFrame,
    n_rows: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return every potentially revealing word and its stem as ``term``.

    Rows with no identifier can only lower a disclosure risk, so the risk computed without them is a safe upper bound.
    """
    frequencies_df = (
        mention_rows_df.select(_terms(policy))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    words_df = _filter_revealing_terms(
        _compute_disclosure_risks(pairs_df, frequencies_df, n_rows), policy
    )
    return words_df.select(
        F.explode(F.array("term", _stem(F.col("term"), policy))).alias("term")
    ).distinct()


def _compute_doc_frequencies(
    texts_df: DataFrame, term_filter: TermBloomFilter, policy: RedactionPolicy
) -> DataFrame:
    """Return ``term`` and row count ``n_term`` for words and stems outside identifiers that pass ``term_filter``."""

    def count_terms(chunk: pa.RecordBatch):
        words, offsets = _extract_words_outside_mentions(
            chunk["text"], find_mentions(chunk["text"], policy.kinds)
        )
        unique_words, word_codes = factorize(words)
        prefixes = pc.utf8_slice_codeunits(unique_words, 0, policy.stem_letters).cast(
            pa.string()
        )
        stems, stem_codes = factorize(
            pc.binary_join_element_wise(prefixes, "*", "").cast(unique_words.type)
        )
        rows, row_word_codes, _ = count_pairs(
            offsets_to_row_indices(offsets), word_codes
        )
        counts = np.concatenate(
            [
                np.bincount(row_word_codes),
                np.bincount(count_pairs(rows, stem_codes[row_word_codes])[1]),
            ]
        )
        terms = pa.concat_arrays([unique_words, stems])
        is_candidate = term_filter.passes(terms)
        return terms.filter(is_candidate), counts[is_candidate]

    counts_df = map_chunks(texts_df, "text", "term string, n long", count_terms)
    return counts_df.groupBy("term").agg(F.sum("n").alias("n_term"))


def _filter_revealing_terms(risks_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    return risks_df.filter(
        ~F.col("term").endswith("*") & (F.col("disclosure") > policy.max_disclosure)
    )


def _with_replacements(risks_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    term = F.col("term")
    revealing_df = _filter_revealing_terms(risks_df, policy)
    stem_risks_df = risks_df.toDF("stem", "stem_disclosure")
    is_safe_stem = (F.col("stem_disclosure") <= policy.max_stem_disclosure) & (
        F.length(term) > policy.stem_letters
    )
    replacement = (
        F.when(is_safe_stem, F.col("stem")).otherwise(REMOVED).alias("replacement")
    )
    joined_df = revealing_df.withColumn("stem", _stem(term, policy)).join(
        stem_risks_df, "stem", "left"
    )
    return joined_df.select(term, "disclosure", replacement)
