import pytest

from staplestat.sources.tables import from_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows


@pytest.fixture
def odd_docs(spark):
    return from_rows(spark, edge_case_rows(), DOCUMENTS_SCHEMA).repartition(2)


@pytest.fixture
def no_docs(spark):
    return from_rows(spark, [], DOCUMENTS_SCHEMA)
