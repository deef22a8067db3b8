"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails validation is discarded,
and its span is not rescanned. Matching runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalise_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_sum = sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalise_phone(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 10 <= len(digits) <= 15 else None


class IdentifierKind(NamedTuple):
    """The detection rule for one kind of identifier.

    ``pattern`` must be valid in both Python and RE2. ``canonical`` normalises a match, or returns None if it's invalid.

    ``opening_run`` is the repeated character class at the start of the pattern. If matching fails at the start of such
    a run, it would fail at every later position in it too, so the search skips the run.
    """

    name: str
    pattern: str
    canonical: Callable[[str], str | None]
    opening_run: str | None = None


IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        str.lower,
        r"[A-Za-z0-9._%+-]",
    ),
    IdentifierKind("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _normalise_ip, r"[0-9]"),
    IdentifierKind("card", r"[0-9](?:[ -]?[0-9])+", _normalise_card),
    IdentifierKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _normalise_phone),
)


class Mention(NamedTuple):
    """The span of an entity in a text. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    kind: str
    entity: str


def find_mentions(
    texts: pa.Array, kinds: tuple[IdentifierKind, ...] = IDENTIFIER_KINDS
) -> dict[int, list[Mention]]:
    """Return mentions by row index, sorted by start offset and then by ``kinds`` order. Rows with none are omitted."""
    mentions_by_row: dict[int, list[Mention]] = {}
    for kind in kinds:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, kind.pattern).fill_null(False)
        ).tolist():
            for match in _iter_matches(kind, texts[row].as_py()):
                if entity := kind.canonical(match[0]):
                    mentions_by_row.setdefault(row, []).append(
                        Mention(*match.span(), kind.name, f"{kind.name}:{entity}")
                    )
    return {
        row: sorted(mentions, key=lambda mention: mention.start)
        for row, mentions in sorted(mentions_by_row.items())
    }


def _iter_matches(kind: IdentifierKind, text: str) -> Iterator[re.Match]:
    pattern = re.compile(kind.pattern)
    run_start_pattern = (
        re.compile(f"(?<!{kind.opening_run}){kind.pattern}")
        if kind.opening_run
        else pattern
    )
    pos = 0
    while match := pattern.match(text, pos) or run_start_pattern.search(text, pos):
        yield match
        pos = match.end()
