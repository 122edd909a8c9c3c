"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that also write tables accept an optional ``output`` path, which defaults to a new location
in the shared checkpoint directory. Each ``*_sql`` module holds the DuckDB reference SQL for the
corresponding query module; the tests compare their results.
"""
