"""Cutting texts into words, as column expressions and on Arrow arrays.

A word is a run of ASCII letters, digits and any characters beyond ASCII, with A to Z lower-cased.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_string_array, flatten_bytes, sizes_to_offsets

NON_WORD_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# For every byte its lower-case form if it can be part of a word, else 0.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def word_array(text: Column, separators: str = NON_WORD_PATTERN) -> Column:
    """The words of ``text`` between ``separators``, with only A to Z lower-cased. A null has none."""
    text = F.coalesce(text, F.lit(""))
    # On pure ASCII ``lower`` does the same as ``translate`` at a fraction of the cost.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, separators), "")


class Words(NamedTuple):
    """The words of several texts in reading order.

    Those of text ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``. ``starts`` and ``ends`` count the bytes of
    all texts laid end to end.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The same words as ``word_array`` gives."""
    data, bounds = flatten_bytes(texts)
    lowered = data.tobytes().translate(_WORD_BYTES)
    inside = np.frombuffer(b"\0" + lowered + b"\0", np.uint8) != 0
    before, after = inside[:-1], inside[1:]
    edge = before != after
    edge[bounds] = True
    starts = np.flatnonzero(edge & after)
    ends = np.flatnonzero(edge & before)
    values = to_string_array(
        lowered.translate(None, b"\0"), sizes_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, bounds), starts, ends)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lower-case every script and blank the punctuation beyond ASCII. Each code point keeps its place."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pN\pM\x00-\x7F]", " ")
    )
