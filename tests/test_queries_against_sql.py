"""Check that every query with a DuckDB reference statement returns the same columns and rows as that statement."""

from importlib import import_module

import pytest

from staplestat.plans.lineage import job_lineage_graph
from tests.helpers import assert_same_rows, run_sql


def _queries_with_sql():
    for module_name in (
        "ingest",
        "cleaning",
        "description",
        "dynamics",
        "warehouse",
        "lineage",
        "streams",
    ):
        query_module, sql_module = (
            import_module(f"staplestat.plans.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(
                query, "__module__", None
            ) == query_module.__name__ and not name.startswith("_"):
                if statement := getattr(sql_module, name.upper(), None):
                    yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, empty_dir, query, statement):
    if query is job_lineage_graph and data_dir == empty_dir:
        with pytest.raises(ValueError, match="no completed run"):
            query(spark, data_dir)
        return
    expected = run_sql(data_dir, statement)
    actual = query(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
