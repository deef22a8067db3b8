"""Exact BM25 top-k search over a corpus.

The inverted index is partitioned by document into shards of bounded size, so building it requires no shuffle and the
posting list of a very frequent term is spread across all shards. Each shard scores with corpus-wide statistics and
prunes with block-max WAND, so merging the per-shard results gives the exact global top k.

Terms are case-folded words. Repeated terms in a query count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm import stream_vbyte
from tidemark.llm.arrays import (
    to_list_array,
    count_pairs,
    flatten_bytes,
    factorize,
    sizes_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)
from tidemark.llm.batches import (
    ddl_to_arrow_schema,
    map_chunks,
    to_arrow_arrays,
    with_computed_columns,
)
from tidemark.llm.block_max_wand import SCORE_UNIT, Bm25, ScoredPostingLists
from tidemark.llm.words import normalize_text, split_words
from tidemark.operators.ranking import top_per_group

SHARD_BYTES = 16 << 20
QUERY_BLOCK_TERMS = 2_000_000

# One row per shard: its documents, its terms and posting list sizes, and the concatenated posting lists
# (document indices and term frequencies).
SHARD_SCHEMA = """
    doc_ids array<long>, lengths array<int>, terms array<string>, list_sizes array<int>, docs binary, counts binary
"""
_HIT_SCHEMA = "query_id long, doc_id long, score double"


def write_index(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write an index of ``doc_id`` and ``text`` to a new ``path``, in shards of up to ``shard_bytes`` of text.

    Every row is a document, including duplicates. Null or empty texts count towards the corpus statistics but never
    match. Rows with a null id are dropped because results could not identify them. Other columns are ignored.
    """

    def build_shard(chunk: pa.RecordBatch):
        # Texts of similar length have similar impact scores, so sorting by length keeps the block-max bounds tight.
        chunk = chunk.take(pc.sort_indices(pc.binary_length(chunk["text"])))
        words = split_words(normalize_text(chunk["text"]))
        terms, term_ids = factorize(words.values)
        posting_term_ids, doc_indices, term_freqs = count_pairs(
            term_ids, offsets_to_row_indices(words.offsets)
        )
        columns = (
            chunk["doc_id"],
            np.diff(words.offsets),
            terms,
            np.bincount(posting_term_ids),
        )
        return (
            *(to_list_array(values, np.array([0, len(values)])) for values in columns),
            [_encode_vbyte(doc_indices)],
            [_encode_vbyte(term_freqs)],
        )

    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    map_chunks(
        valid_docs, "text", SHARD_SCHEMA, build_shard, shard_bytes
    ).write.parquet(path)
    return docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(path)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents of each query.

    ``queries`` has ``query_id`` and ``text`` columns. Ties are broken by lowest document id. Only documents that share
    a term with the query match, so a null or empty query returns no rows. Rows with the same ``query_id``, including
    null, are merged into one query with all their terms.

    Queries are sent to the shards in blocks of about ``block_terms`` terms, and each block takes one pass over the
    index.
    """
    if k < 1 or not 0 <= k1 <= 10 or not 0 <= b <= 1:
        raise ValueError(
            "k must be positive, k1 between 0 and 10, and b between 0 and 1"
        )
    n_docs, mean_length = (
        index.select(F.explode("lengths").alias("n"))
        .agg(F.count("*"), F.avg("n"))
        .first()
    )
    scoring = Bm25(n_docs, mean_length or 1.0, k1, b)
    with scratch.workspace(index.sparkSession) as materialize:
        query_terms = materialize(_extract_query_terms(queries))
        n_blocks = (
            query_terms.agg(F.sum(F.size("terms"))).first()[0] or 0
        ) // block_terms + 1
        query_terms = query_terms.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )
        doc_freqs = materialize(
            _compute_doc_frequencies(
                index,
                query_terms.select(
                    "block", F.explode("terms").alias("term")
                ).distinct(),
            )
        )

        results_dir = scratch.new_folder(index.sparkSession, "answers")
        for block in range(n_blocks):
            block_queries, block_doc_freqs = (
                df.filter(F.col("block") == block).toArrow()
                for df in (query_terms, doc_freqs)
            )
            hits = index.mapInArrow(
                _QueryBlock(block_queries, block_doc_freqs, scoring, k).hits,
                _HIT_SCHEMA,
            )
            top_hits = top_per_group(hits, ["query_id"], k, F.desc("score"), "doc_id")
            top_hits.withColumnRenamed("position", "rank").write.mode("append").parquet(
                results_dir
            )
    return index.sparkSession.read.schema(
        "query_id long, rank int, doc_id long, score double"
    ).parquet(results_dir)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run ``search`` on a temporary index of ``docs`` that is deleted afterwards."""
    with scratch.temporary_folder(docs.sparkSession) as path:
        return search(write_index(docs, path), queries, k)


def _encode_vbyte(values: np.ndarray) -> bytes:
    return b"".join(
        flatten_bytes(part)[0].tobytes()
        for part in stream_vbyte.encode(values, np.array([len(values)]))
    )


def _decode_vbyte(encoded: pa.Scalar, count: int) -> np.ndarray:
    control, data = np.split(
        np.frombuffer(encoded.as_py(), np.uint8), [(count + 3) // 4]
    )
    return stream_vbyte.decode(control, data, np.array([count]))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array):
        words = split_words(normalize_text(texts))
        return [to_list_array(words.values, words.offsets)]

    texts = queries.select(F.col("query_id").cast("long"), "text")
    tokenized = with_computed_columns(texts, "text", "terms array<string>", tokenize)
    terms = tokenized.select(
        "query_id", F.explode(F.array_distinct("terms")).alias("term")
    )
    return terms.groupBy("query_id").agg(F.collect_set("term").alias("terms"))


def _compute_doc_frequencies(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Add each term's corpus-wide document frequency as ``n_docs``, dropping terms that are not in the index."""
    list_sizes = index.select(F.inline(F.arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    return query_terms.join(
        list_sizes.groupBy("term").agg(F.sum("size").alias("n_docs")), "term"
    )


class _QueryBlock:
    """A block of queries, encoded as term ids in a shared vocabulary and sent to every task."""

    def __init__(
        self, queries: pa.Table, doc_freqs: pa.Table, scoring: Bm25, k: int
    ) -> None:
        self._ids = queries["query_id"].combine_chunks()
        self._vocabulary = doc_freqs["term"].combine_chunks()
        self._idf = scoring.idf(doc_freqs["n_docs"].to_numpy())
        self._scoring = scoring
        self._k = k
        terms = queries["terms"].combine_chunks()
        term_ids = (
            pc.index_in(terms.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        self._terms = term_ids[term_ids >= 0]
        self._offsets = sizes_to_offsets(term_ids >= 0)[
            sizes_to_offsets(terms.value_lengths().to_numpy())
        ]
        self._schema = ddl_to_arrow_schema(_HIT_SCHEMA)

    def hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k hits across one task's shards.

        The k-th best score so far is the pruning threshold for the next shard.
        """
        k = self._k
        queries = np.split(self._terms, self._offsets[1:-1])[: len(self._ids)]
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.zeros((len(queries), k))
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            doc_ids = shard["doc_ids"].values.to_numpy()
            posting_lists = self._lists_of(shard)
            for term_ids, query_top_ids, query_top_scores in zip(
                queries, top_ids, top_scores
            ):
                doc_indices, scores = posting_lists.top(
                    term_ids, k, max(query_top_scores[-1], 1)
                )
                ids = np.concatenate([query_top_ids, doc_ids[doc_indices]])
                scores = np.concatenate([query_top_scores, scores])
                order = np.lexsort((ids, -scores))[:k]
                query_top_ids[:], query_top_scores[:] = ids[order], scores[order]
        is_hit = top_scores > 0
        columns = (
            self._ids.take(np.nonzero(is_hit)[0]),
            top_ids[is_hit],
            top_scores[is_hit] * SCORE_UNIT,
        )
        yield pa.record_batch(
            to_arrow_arrays(columns, self._schema), schema=self._schema
        )

    def _lists_of(self, shard: pa.StructScalar) -> ScoredPostingLists:
        """Return a shard's scored posting lists in vocabulary order, with empty lists for missing terms."""
        doc_lengths = shard["lengths"].values.to_numpy()
        stored_sizes = shard["list_sizes"].values.to_numpy()
        term_ids = (
            pc.index_in(shard["terms"].values, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        offsets = sizes_to_offsets(stored_sizes)
        in_vocabulary = term_ids >= 0
        starts, sizes = np.zeros((2, len(self._vocabulary)), np.int64)
        starts[term_ids[in_vocabulary]], sizes[term_ids[in_vocabulary]] = (
            offsets[:-1][in_vocabulary],
            stored_sizes[in_vocabulary],
        )
        doc_indices, term_freqs = (
            _decode_vbyte(shard[name], offsets[-1])[expand_ranges(starts, sizes)]
            for name in ("docs", "counts")
        )
        impacts = self._scoring.impacts(
            np.repeat(self._idf, sizes), term_freqs, doc_lengths[doc_indices]
        )
        return ScoredPostingLists(len(doc_lengths), sizes, doc_indices, impacts)
