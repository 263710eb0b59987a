"""Tests that every exact query matches its SQL definition."""

import pytest

from tests.comparing import assert_same_rows, run_sql, load_sql_definitions

SQL_DEFINITIONS = load_sql_definitions()

CASES = [
    pytest.param(
        data, name, marks=pytest.mark.query(data, name, broadcasts=data != "toy_dir")
    )
    for data in ("toy_dir", "sample_dir", "empty_dir")
    for name in SQL_DEFINITIONS
]


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_sql_definition(request, query_result, data, name):
    assert_same_rows(
        query_result, run_sql(SQL_DEFINITIONS[name], request.getfixturevalue(data))
    )
