"""Reference SQL (DuckDB dialect) for some corpus queries, using brute force instead of an index."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
SIMILAR_DOCUMENTS = (_SQL_DIR / "similar_documents.sql").read_text(encoding="utf-8")
