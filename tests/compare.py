"""Comparing results with what DuckDB computes from the same files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.queries.statements import load_statement
from tidemark.sources.inputs import INPUT_SCHEMAS


def run_named_sql(name: str, folder: str) -> pa.Table:
    """The result of the named SQL statement over the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(load_statement(name)).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    """Exact values first, so that rounding noise cannot order two results differently."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        f"{round(value, 11) + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Both hold the same rows the same number of times, in any order and up to rounding."""
    wanted = (
        to_tuples(expected) if isinstance(expected, DataFrame | pa.Table) else expected
    )
    found = sorted(to_tuples(actual), key=_sort_key)
    wanted = sorted(wanted, key=_sort_key)
    for left, right in zip(found, wanted, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(found) == len(wanted), f"found {len(found)} rows, expected {len(wanted)}"


def assert_matches_sql(
    actual: DataFrame, name: str, folder: str, *, may_be_empty: bool = False
) -> None:
    expected = run_named_sql(name, folder)
    assert (
        expected.num_rows or may_be_empty
    ), "the inputs give the statement nothing to find"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
