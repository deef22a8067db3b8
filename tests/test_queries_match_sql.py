"""Check that each query with a reference SQL statement matches its results on sample, messy and empty inputs."""

from __future__ import annotations

import pytest

from tidemark.queries.catalog import QUERIES
from tidemark.queries.statements import has_statement


@pytest.mark.sql_comparison
@pytest.mark.parametrize("inputs", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(sql_comparisons, name, inputs):
    sql_comparisons[name, inputs].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_returns_no_rows_for_empty_inputs(
    spark, empty_folder, name
):
    assert QUERIES[name](spark, empty_folder).collect() == []
