"""Check every query that has a SQL equivalent against DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import rows
from tests.support.statements import QUERIES, STATEMENTS, assert_matches_statement


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name):
        assert_matches_statement(QUERIES[name](spark, folder), name, folder)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_statement_returns_rows_for_edge_case_crawl(awkward_folder):
    empty = [
        name
        for name, sql in STATEMENTS.items()
        if not len(rows.run_sql(awkward_folder, sql))
    ]
    assert not empty
