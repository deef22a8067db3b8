"""Score the permissiveness of SPDX licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``.

Evaluation uses the shunting-yard algorithm with SPDX precedence: WITH, then AND, then OR. OR takes the more permissive
licence, AND takes the more restrictive one, and a WITH exception relaxes copyleft to weak copyleft.
"""

from __future__ import annotations

import re
from typing import NamedTuple

PUBLIC_DOMAIN = 1.0
PERMISSIVE = 0.9
WEAK_COPYLEFT = 0.6
COPYLEFT = 0.4
RESTRICTED = 0.2
NO_GRANT = 0.0

# Licence families by permissiveness score. Labels are assigned to a family by longest prefix match.
LICENCE_FAMILIES = {
    PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ),
    WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
}

_PERMISSIVENESS_BY_FAMILY = {
    family: score for score, families in LICENCE_FAMILIES.items() for family in families
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*+([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenceTerms(NamedTuple):
    """The licence ``labels`` in an expression and its permissiveness score (``freedom``), from 0 to 1."""

    labels: frozenset[str]
    freedom: float


def normalise_licence_id(identifier: str) -> str:
    """Return the label shared by tags and notices: ``Apache-2.0`` -> ``apache-2``, ``GPL-3.0-or-later`` -> ``gpl-3+``."""
    label = identifier.lower().removesuffix("-only").replace("-or-later", "+")
    return re.sub(
        r"-[0-9]\.[0-9]$" if label.startswith("cc") else r"\.0(?=\+?$)", "", label
    )


def get_permissiveness(label: str) -> float:
    """Return the permissiveness score for a licence label, or ``NO_GRANT`` if it is unknown."""
    name = label.removesuffix("+") + "-"
    families = [
        family for family in _PERMISSIVENESS_BY_FAMILY if name.startswith(f"{family}-")
    ]
    return _PERMISSIVENESS_BY_FAMILY[max(families, key=len)] if families else NO_GRANT


def evaluate(text: str, start: int = 0) -> LicenceTerms:
    """Evaluate the licence expression beginning at ``start``. Raise ValueError if it is malformed.

    Parsing stops at the end of the line, or at anything that cannot continue the expression, e.g. a comment terminator.
    """
    labels: set[str] = set()
    operands: list[str | float] = []
    operators: list[str] = []

    def resolve_operand(operand: str | float) -> float:
        """Resolve an operand to its score. A label stays unresolved on the stack until no WITH can apply to it."""
        if isinstance(operand, float):
            return operand
        labels.add(operand)
        return get_permissiveness(operand)

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            operator = operators.pop()
            right = operands.pop()
            left = operands.pop()
            if operator != "with":
                operands.append(
                    (max if operator == "or" else min)(
                        resolve_operand(left), resolve_operand(right)
                    )
                )
            elif isinstance(left, str) and isinstance(right, str):
                labels.add(f"{left}-with-{right}")
                operands.append(
                    WEAK_COPYLEFT
                    if get_permissiveness(left) == COPYLEFT
                    else get_permissiveness(left)
                )
            else:
                raise ValueError("WITH joins one licence and one exception")

    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1].lower(), match.end()
        if expects_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            operands.append(normalise_licence_id(token))
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            apply_operators(1)
            operators.pop()
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    apply_operators(1)
    permissiveness = resolve_operand(operands.pop())
    return LicenceTerms(frozenset(labels), permissiveness)
