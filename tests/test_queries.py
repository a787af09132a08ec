"""Tests that queries match their DuckDB reference SQL and handle an empty dataset."""

import pytest

from tests.comparing import assert_matches_sql
from wakeline.queries import sql
from wakeline.queries.catalog import discover_queries

QUERIES = discover_queries()
SQL_QUERY_NAMES = sql.names()
CASES = [
    (dataset, name)
    for dataset in ("sample", "awkward_folder")
    for name in SQL_QUERY_NAMES
]
CASES += [("empty_folder", name) for name in QUERIES]


@pytest.fixture(scope="module")
def results(request, in_background):
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    return {
        (case["dataset"], case["name"]): in_background(
            QUERIES[case["name"]], request.getfixturevalue(case["dataset"])
        )
        for case in selected_cases
    }


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query_returns_expected_rows(request, results, dataset, name):
    result = results.pop((dataset, name)).result()
    if name in SQL_QUERY_NAMES:
        assert_matches_sql(
            result, sql.get_statement(name), request.getfixturevalue(dataset)
        )
    else:
        assert result.num_rows == 0
