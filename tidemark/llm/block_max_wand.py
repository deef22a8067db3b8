"""Exact BM25 top-k retrieval on one inverted index shard, using block-max WAND with arrays instead of cursors.

Following Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), a document is fully scored
only if two upper bounds reach the current k-th best score: first the sum of the per-list maxima (the WAND pivot test),
then the sum of the maxima of the blocks containing it. The threshold rises as higher-scoring documents are found.

Long posting lists are split into blocks of consecutive documents. In a short list nearly every posting would be alone
in its block, so the postings' impacts are used directly as upper bounds.

Scores are fixed-point, so sums are exact in any order and identical texts get the same score on every shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.arrays import sizes_to_offsets, expand_ranges

SCORE_UNIT = 2.0**-22
BLOCK_DOCS = 8

# A posting list is long if it contains at least 1 in N of the shard's documents.
_LONG_LIST_THRESHOLD = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters and the corpus-wide statistics that every shard uses for scoring."""

    n_docs: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - doc_frequencies + 0.5) / (doc_frequencies + 0.5))

    def impacts(
        self, idf: np.ndarray, tf: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution as a whole number of ``SCORE_UNIT``, with a minimum of 1."""
        saturation = (
            tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length))
        )
        return np.maximum(np.rint(idf * saturation / SCORE_UNIT), 1)


class ScoredPostingLists:
    """A shard's posting lists and their impacts. Documents are numbered from 0, and ``sizes`` holds the list lengths.

    ``n_scored`` counts the documents that passed both upper-bound checks and were fully scored.
    """

    def __init__(
        self, n_docs: int, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.n_scored = 0
        self._n_docs = n_docs
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)
        self._docs = docs.astype(np.intp)
        self._impacts = impacts
        long_lists = np.flatnonzero(sizes * _LONG_LIST_THRESHOLD >= n_docs)
        self._long_row = np.full(len(sizes), -1)
        self._long_row[long_lists] = np.arange(len(long_lists))
        n_blocks = -(-n_docs // BLOCK_DOCS)
        postings = expand_ranges(self._starts[long_lists], sizes[long_lists])
        self._long = np.zeros((n_blocks * BLOCK_DOCS, len(long_lists)), np.uint32)
        self._long[
            docs[postings], np.repeat(np.arange(len(long_lists)), sizes[long_lists])
        ] = impacts[postings]
        self._block_max = (
            self._long.reshape(n_blocks, BLOCK_DOCS, len(long_lists))
            .max(axis=1)
            .T.astype(float, order="C")
        )
        self._list_max = self._block_max.max(axis=1, initial=0)

    def top(
        self, list_ids: np.ndarray, k: int, threshold: float = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents and scores for ``list_ids`` that reach ``threshold``, including all ties."""
        rows = self._long_row[list_ids]
        long_rows = np.sort(rows[rows >= 0])
        short_lists = list_ids[rows < 0]
        postings = expand_ranges(self._starts[short_lists], self._sizes[short_lists])
        short_scores = np.bincount(
            self._docs.take(postings), self._impacts.take(postings), self._n_docs
        )

        pivots = np.flatnonzero(
            short_scores >= threshold - self._list_max[long_rows].sum()
        )
        upper_bounds = (
            short_scores[pivots]
            + self._block_max[long_rows].sum(axis=0)[pivots // BLOCK_DOCS]
        )
        docs = pivots[:0]
        scores = upper_bounds[:0]
        batch_size = 2 * k
        while (candidates := np.flatnonzero(upper_bounds >= threshold)).size:
            # Score the highest upper bounds first, in growing batches, because they raise the threshold fastest.
            pivots = pivots[candidates]
            upper_bounds = upper_bounds[candidates]
            selected = np.argpartition(
                upper_bounds, max(len(upper_bounds) - batch_size, 0)
            )[-batch_size:]
            upper_bounds[selected], batch_size, batch = (
                0,
                8 * batch_size,
                pivots[selected],
            )
            long_scores = self._long.take(
                batch[:, None] * self._long.shape[1] + long_rows
            ).sum(axis=1)
            docs = np.concatenate([docs, batch])
            scores = np.concatenate([scores, short_scores[batch] + long_scores])
            self.n_scored += len(batch)
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            docs = docs[scores >= threshold]
            scores = scores[scores >= threshold]
        return docs, scores
