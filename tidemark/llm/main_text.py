"""Extract the main text of web pages using maximum subsequence segmentation.

Weights are learned from labelled pages. A word's positive weight is the fraction of similar words that were content,
and a tag's penalty is the fraction of similar tags that were not. A single linear scan then finds the contiguous
region with the highest sum. See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009).

A page is labelled if its publisher or an annotator marked the content with ``article`` or ``main``. Each labelled page
is counted twice, with and without that label, so the weights also generalise to unlabelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_chunks, with_computed_columns
from tidemark.llm.bounds import sample_by_hash
from tidemark.llm.page_tokens import (
    IN_FURNITURE,
    INSIDE,
    LINKED_WORDS,
    OUTSIDE,
    TAG,
    UNMARKED,
    WORDS,
    tokenize_page,
)

MAX_TRAINING_PAGES = 20_000

# Maps a token's (kind, element, place) to (total count, content count).
TokenCounts = Mapping[tuple[str, str, str], tuple[int, int]]

# Prior probability that a token is content, by place with a fallback to kind. Weighted as two observations.
_PRIOR_BY_PLACE = {IN_FURNITURE: 0.001, OUTSIDE: 0.001, INSIDE: 0.999}
_PRIOR_BY_KIND = {WORDS: 0.8, LINKED_WORDS: 0.1, TAG: 0.2}


def fit_token_counts(
    pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TokenCounts:
    """Sample up to ``max_pages`` pages by ``page_id`` hash and count the tokens of those that are labelled.

    The result has at most a few hundred entries, because kind, element and place each have a fixed set of values.
    """

    def count_tokens(chunk: pa.RecordBatch):
        total_counts = Counter()
        content_counts = Counter()
        for html in chunk["html"].to_pylist():
            for kind, element, place, _, size in tokenize_page(html):
                for feature_place in {UNMARKED: (), IN_FURNITURE: (place,)}.get(
                    place, (place, UNMARKED)
                ):
                    total_counts[kind, element, feature_place] += size
                    content_counts[kind, element, feature_place] += size * (
                        place == INSIDE
                    )
        return (
            list(total_counts),
            list(total_counts.values()),
            [content_counts[feature] for feature in total_counts],
        )

    sampled_ids_df = F.broadcast(
        sample_by_hash(pages_df.select("page_id"), "page_id", max_pages)
    )
    sample_df = pages_df.join(sampled_ids_df, "page_id", "left_semi").select("html")
    counts_df = map_chunks(
        sample_df,
        "html",
        "feature array<string>, seen long, content long",
        count_tokens,
    )
    return {
        tuple(feature): (n_total, n_content)
        for feature, n_total, n_content in counts_df.groupBy("feature").sum().collect()
    }


def compute_token_weight(
    token_counts: TokenCounts, kind: str, element: str, place: str
) -> float:
    """Return a token's smoothed weight, in the open interval (0, 1) for a word and (-1, 0) for a tag."""
    n_total, n_content = token_counts.get((kind, element, place), (0, 0))
    content_prob = (
        n_content + 2 * _PRIOR_BY_PLACE.get(place, _PRIOR_BY_KIND[kind])
    ) / (n_total + 2)
    return content_prob - 1 if kind == TAG else content_prob


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = running_sum
    return best_region


def extract_main_text(html: str | None, token_counts: TokenCounts) -> str:
    """Return the text of the highest-scoring region, excluding any boilerplate within it."""
    tokens = tokenize_page(html)
    region = find_best_region(
        size * compute_token_weight(token_counts, kind, element, place)
        for kind, element, place, _, size in tokens
    )
    fragments = (
        token.text
        for token in tokens[region]
        if token.kind == TAG or token.place != IN_FURNITURE
    )
    return " ".join("".join(fragments).split())


def extract(pages_df: DataFrame, token_counts: TokenCounts) -> DataFrame:
    """Add ``text``, the main text extracted from the full ``html``, and its length ``n_chars``, without a shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and boilerplate-only
    pages produce an empty string. Duplicate rows are preserved. If ``token_counts`` is empty, the priors are used.
    """

    def extract_chunk(chunk: pa.Array):
        return [[extract_main_text(html, token_counts) for html in chunk.to_pylist()]]

    texts_df = with_computed_columns(pages_df, "html", "text string", extract_chunk)
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
