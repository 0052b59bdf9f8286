"""Test that each text query with a DuckDB equivalent returns the same columns and rows as the SQL."""

import pytest

from staplestat.llm import queries, queries_sql
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.source_divergence,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    actual = query(spark, sample_dir)
    expected = run_sql(sample_dir, getattr(queries_sql, query.__name__.upper()))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
