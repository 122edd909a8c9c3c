"""The SQL that states a query's result, by the query's name."""

from doctriage.catalog import named_queries
from doctriage.plans import (
    corpus_sql,
    crawl_sql,
    ingest_sql,
    live_sql,
    quality_sql,
    ranking_sql,
    terms_sql,
)
from tests.support import rows

QUERIES = named_queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        corpus_sql,
        crawl_sql,
        ingest_sql,
        live_sql,
        quality_sql,
        ranking_sql,
        terms_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def assert_matches_statement(result, name, folder):
    """The result has the columns, types and rows of the statement for the query ``name``."""
    expected = rows.run_sql(folder, STATEMENTS[name])
    assert result.dtypes == rows.column_types(expected)
    rows.assert_same_rows(result, expected)
