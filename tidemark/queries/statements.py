"""Reference SQL (DuckDB dialect) for the queries, written independently of their Spark implementations.

Each file in ``sql/`` is named after what it computes and can include another as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the query ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL for ``name`` with all includes expanded. It expects views named after the input tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
