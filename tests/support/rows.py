"""Helpers to convert and compare rows across Python, Parquet, DuckDB and Spark."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from doctriage.sources.folder import TABLE_SCHEMAS


def make_arrow_table(name, records):
    """Build an Arrow table from dicts using the named input schema; missing columns are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def frame(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_folder(path, tables):
    """Write every input table to a data folder as Parquet; omitted tables are written empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def append_records(path, name, records):
    """Append a Parquet file to a table in a data folder, simulating a running crawl."""
    table_dir = Path(path) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, records), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def read(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def read_report(path):
    """Read the rows of a published CSV report, processing part files in filename order."""
    records = []
    for part_file in sorted(Path(path).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def run_sql(path, statement, **table_overrides):
    """Run a DuckDB statement against a data folder, optionally overriding some tables' rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.register(name, pq.read_table(f"{path}/{name}.parquet"))
        for name, records in table_overrides.items():
            conn.register(name, make_arrow_table(name, records))
        return conn.sql(statement).to_arrow_table()


def to_dicts(result):
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_tuples(result):
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row)
        for row in to_dicts(result)
    ]


def get_spark_dtypes(table):
    """Return the schema of an Arrow table in ``DataFrame.dtypes`` format."""
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(to_tuples(data), key=_sort_key) for data in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
