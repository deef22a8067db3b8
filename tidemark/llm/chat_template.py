"""ChatML template: each turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

Escaping prevents a turn's content from injecting turn delimiters, and roles and texts round-trip exactly.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.S
)


def escape(text: str) -> str:
    r"""Escape control tokens by inserting an extra backslash between ``<`` and ``|``. Other text is unchanged."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def role_line(role: str) -> str:
    """Format the role header, percent-encoding special characters to keep it on a single line."""
    return quote(role, safe="") + "\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
