"""Check each query against its reference SQL statement, where one exists."""

import pytest

from tests.comparing import assert_tables_equal, run_sql
from tierlens.queries import catalog, sql


def assert_query_matches_sql(name, tables):
    result = catalog()[name](tables.spark, tables.folder).toArrow()
    assert len(result) > 0
    assert_tables_equal(result, run_sql(sql.build_statement(name), tables.folder))


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(name, odd):
    assert_query_matches_sql(name, odd)
