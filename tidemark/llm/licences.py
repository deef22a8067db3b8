"""Scan full texts for licence notices and SPDX identifier tags.

A single Aho-Corasick automaton matches all phrases in one pass over the tokenized text, ignoring punctuation, case and
line breaks within a notice. The licence expression after a tag is parsed from the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import to_list_array, flatten_bytes
from tidemark.llm.batches import with_computed_columns
from tidemark.llm.licence_terms import (
    NO_GRANT,
    LicenceTerms,
    evaluate,
    get_permissiveness,
)
from tidemark.llm.words import Words, split_words

# Licence notice phrases mapped to their labels.
CORE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = CORE_NOTICES | {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
RESERVED = "all-rights-reserved"
MALFORMED = "malformed-tag"

_FINDING_TYPE = "struct<phrase string, word long, label string>"
_OUTPUT_SCHEMA = (
    f"n_words long, findings array<{_FINDING_TYPE}>, labels array<string>, score double"
)


def scan(docs_df: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``findings``, their sorted distinct ``labels``, and ``score``, without a shuffle.

    ``notices`` maps phrases (lowercase words separated by single spaces) to labels. Each finding holds the ``phrase``,
    its zero-based starting ``word`` index and a ``label``. Findings are sorted by word index and may overlap.

    ``score`` is the permissiveness, from 0 to 1, of the text's most restrictive notice or tag. "All rights reserved" is
    treated as a preamble and ignored when a licence is also present. A malformed tag scores ``NO_GRANT``, as does a
    text with no findings, including a null or empty one. Duplicate rows are preserved.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()

    def score_text(
        text_bytes: np.ndarray, word_ends: np.ndarray, matches: list[tuple[int, str]]
    ):
        """Return the findings, labels and score for one text."""
        text, findings, scores = text_bytes.tobytes().decode("latin-1"), [], []
        for word_index, phrase in sorted(matches):
            if phrase == TAG:
                terms = _parse_spdx_tag(text, word_ends[word_index + TAG.count(" ")])
            else:
                terms = LicenceTerms(
                    frozenset([notices[phrase]]), get_permissiveness(notices[phrase])
                )
            findings += [(phrase, word_index, label) for label in sorted(terms.labels)]
            if terms.labels - {RESERVED}:
                scores.append(terms.freedom)
        return (
            findings,
            sorted({label for _, _, label in findings}),
            min(scores, default=NO_GRANT),
        )

    def scan_chunk(texts: pa.Array):
        words, (data, byte_offsets) = split_words(texts), flatten_bytes(texts)
        results = [([], [], NO_GRANT)] * len(texts)
        for row, matches in _iter_matches(automaton, words):
            word_ends = (
                words.ends[words.offsets[row] : words.offsets[row + 1]]
                - byte_offsets[row]
            )
            results[row] = score_text(
                data[byte_offsets[row] : byte_offsets[row + 1]], word_ends, matches
            )
        return np.diff(words.offsets), *zip(*results)

    return with_computed_columns(docs_df, "text", _OUTPUT_SCHEMA, scan_chunk)


def _iter_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """Yield each matching row with its (first word index, phrase) pairs. Bytes are matched as Latin-1 characters."""
    joined_texts = pc.binary_join(
        to_list_array(words.values.cast(pa.binary()), words.offsets), b" "
    )
    for row, text in enumerate(joined_texts.to_pylist()):
        if matches := list(automaton.iter(f" {text.decode('latin-1')} ")):
            space_offsets = np.flatnonzero(
                np.frombuffer(b" " + text + b" ", np.uint8) == ord(" ")
            )
            yield row, [
                (
                    int(np.searchsorted(space_offsets, end)) - phrase.count(" ") - 1,
                    phrase,
                )
                for end, phrase in matches
            ]


def _parse_spdx_tag(text: str, tag_end: int) -> LicenceTerms:
    """Parse the expression after an SPDX tag. A tag name with no colon is not a declaration and has no labels."""
    if not text.startswith(":", tag_end):
        return LicenceTerms(frozenset(), NO_GRANT)
    try:
        return evaluate(text, tag_end + 1)
    except ValueError:
        return LicenceTerms(frozenset([MALFORMED]), NO_GRANT)
