"""Detection and redaction of personal data (PII): direct identifiers and the terms that could reveal them.

``terms`` is the output of ``disclosure.find_revealing_terms``. Rows are processed independently, so duplicate rows
produce duplicate results and ids may be null or non-unique.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.arrays import count_pairs, factorize, offsets_to_row_indices, row_sums
from tidemark.llm.batches import map_chunks, temp_column_name, with_computed_columns
from tidemark.llm.bounds import TermBloomFilter
from tidemark.llm.disclosure import RedactionPolicy, tokenize_with_offsets
from tidemark.llm.identifiers import find_mentions
from tidemark.llm.words import normalize_text, split_words
from tidemark.operators.skew import salted_join

REVEALING_KIND = "revealing"

# (kind, start, end, replacement), with start and end measured in code points.
Span = tuple[str, int, int, str]


def with_spans(
    docs: DataFrame, terms: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add a ``spans`` array of ``kind``, ``start``, ``end`` and ``replacement``, sorted by start, then by kind order.

    Identifiers of different kinds may overlap. A revealing term is marked wherever it occurs outside an identifier,
    even in texts that mention no entity. A null or empty text has no spans.
    """

    def build_spans_column(texts: pa.Array, spans: dict[int, list[Span]]):
        return [spans.get(row, []) for row in range(len(texts))]

    field_ddl = (
        "spans array<struct<kind string, start int, end int, replacement string>>"
    )
    return _with_column_from_spans(docs, terms, policy, field_ddl, build_spans_column)


def sanitise(
    docs: DataFrame, terms: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact every span in ``text``. Overlapping spans are merged and use the first replacement. Nulls stay null."""

    def redact_texts(texts: pa.Array, spans: dict[int, list[Span]]):
        redacted = pa.array(
            [
                _replace_spans(texts[row].as_py(), row_spans)
                for row, row_spans in spans.items()
            ],
            texts.type,
        )
        indices = np.arange(len(texts))
        indices[list(spans)] = len(texts) + np.arange(len(spans))
        return pa.concat_arrays([texts, redacted]).take(indices)

    return _with_column_from_spans(docs, terms, policy, "text string", redact_texts)


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_spans(
    texts: pa.Array, replacements: Mapping[str, str], policy: RedactionPolicy
) -> dict[int, list[Span]]:
    """Return the spans keyed by row index, omitting texts that have none."""
    spans = {
        row: [
            (kind, start, end, f"[{kind.upper()}]") for start, end, kind, _ in mentions
        ]
        for row, mentions in find_mentions(texts, policy.kinds).items()
    }
    if not replacements:
        return spans
    revealing_terms = pa.array(replacements.keys(), pa.large_string())

    def is_revealing(words: pa.Array) -> np.ndarray:
        return pc.is_in(words, revealing_terms).to_numpy(zero_copy_only=False)

    words = split_words(normalize_text(texts))
    matched_rows = np.flatnonzero(row_sums(is_revealing(words.values), words.offsets))
    words = tokenize_with_offsets(texts.take(matched_rows))
    revealing_mask = is_revealing(words.values)
    for row, row_start, row_end in zip(
        matched_rows.tolist(), words.offsets, words.offsets[1:]
    ):
        row_spans = spans.setdefault(row, [])
        covered = np.zeros(words.ends[row_end - 1], bool)
        for _, start, end, _ in row_spans:
            covered[start:end] = True
        for word_index in row_start + np.flatnonzero(revealing_mask[row_start:row_end]):
            start, end = int(words.starts[word_index]), int(words.ends[word_index])
            if not covered[start:end].any():
                row_spans.append(
                    (
                        REVEALING_KIND,
                        start,
                        end,
                        replacements[words.values[word_index].as_py()],
                    )
                )
        row_spans.sort(key=lambda span: span[1])
    return spans


def _with_column_from_spans(
    docs: DataFrame,
    terms: DataFrame,
    policy: RedactionPolicy,
    field_ddl: str,
    build_column: Callable,
) -> DataFrame:
    """Add the column that ``build_column`` computes from the texts and their spans."""
    terms = terms.select("term", "replacement")
    if (
        len(collected_terms := terms.take(policy.broadcast_terms + 1))
        <= policy.broadcast_terms
    ):
        replacements = dict(collected_terms)

        def compute_with_all_terms(texts: pa.Array):
            return [build_column(texts, _find_spans(texts, replacements, policy))]

        return with_computed_columns(docs, "text", field_ddl, compute_with_all_terms)

    def compute_with_joined_terms(texts: pa.Array, joined_terms: pa.Array):
        replacements = {
            pair["term"]: pair["replacement"]
            for pair in joined_terms.flatten().to_pylist()
        }
        return [build_column(texts, _find_spans(texts, replacements, policy))]

    key_col = temp_column_name()
    terms_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, F.xxhash64("doc_id", "text"))
    joined = keyed_docs.join(
        _find_terms_by_key(keyed_docs.select(key_col, "text"), terms).toDF(
            key_col, terms_col
        ),
        key_col,
        "left",
    )
    return with_computed_columns(
        joined, "text", field_ddl, compute_with_joined_terms, beside=terms_col
    ).drop(key_col, terms_col)


def _find_terms_by_key(keyed_texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect the rows of ``terms`` that occur in each key's texts.

    Key collisions are harmless, because the extra terms do not match the text.
    """
    bloom_filter = TermBloomFilter(terms)

    def find_candidate_terms(chunk: pa.RecordBatch):
        words = split_words(normalize_text(chunk["text"]))
        vocabulary, term_ids = factorize(words.values)
        is_candidate = bloom_filter.passes(vocabulary)[term_ids]
        row_indices, candidate_ids, _ = count_pairs(
            offsets_to_row_indices(words.offsets)[is_candidate], term_ids[is_candidate]
        )
        return chunk.column(0).take(row_indices), vocabulary.take(candidate_ids)

    candidates = scratch.materialize(
        map_chunks(keyed_texts, "text", "key long, term string", find_candidate_terms)
    )
    matched_terms = salted_join(candidates, terms, ["term"], ["key"])
    return matched_terms.groupBy("key").agg(
        F.collect_set(F.struct("term", "replacement"))
    )
