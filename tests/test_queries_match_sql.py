"""Tests that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from shopstrata.plans.catalogue import all_queries
from tests.sql_comparison import EXPORT_CONFIGS, get_reference_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("export", EXPORT_CONFIGS)
@pytest.mark.parametrize("sql_query", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, sql_query, export):
    comparisons[sql_query, export].result()
