"""Tests that every query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linetally.registry import runners, sql_definitions
from tests.awkward_data import make_edge_case_tables
from tests.support import assert_matches_sql, get_dataset_path, write_tables


@pytest.fixture(
    scope="module", params=["given", "awkward_without_broadcasts", "few_rows", "empty"]
)
def comparisons(request, spark, cluster_like, awkward, empty, tmp_path_factory):
    """Futures comparing each selected query to its SQL on one dataset. Small queries run faster concurrently."""
    session, folder = {
        "given": (spark, get_dataset_path("sf0.01")),
        "awkward_without_broadcasts": (cluster_like, awkward),
        "few_rows": (
            spark,
            write_tables(
                tmp_path_factory.mktemp("few"), make_edge_case_tables(seed=6, size=4)
            ),
        ),
        "empty": (spark, empty),
    }[request.param]

    def compare_to_sql(name):
        assert_matches_sql(runners()[name](session, folder), name, folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {name: pool.submit(compare_to_sql, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql_definitions())
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
