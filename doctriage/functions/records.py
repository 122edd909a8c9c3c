"""Parse the backtick-delimited records written by PDF workers.

``from_csv`` silently repairs bad quoting and pads short records. These expressions are strict, so
a malformed record is reported instead of being loaded with shifted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SEPARATOR = "`"

# Record statuses that do not indicate a parse error.
GOOD, HEADER = "good", "header"

_NEXT_FIELD = rf'\G("(?:[^"]++|"")*+"|(?!")[^{SEPARATOR}]*+){SEPARATOR}'


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes and stopping at the first badly quoted one."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(SEPARATOR)), F.lit(_NEXT_FIELD), 1
    )


def is_well_quoted(record: Column, fields: Column) -> Column:
    """Check whether the fields from ``split_raw_fields`` cover the entire record."""
    return F.octet_length(F.array_join(fields, SEPARATOR)) == F.octet_length(record)


def unquote_field(field: Column) -> Column:
    """Unquote a raw field, or return null if it is empty."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_strict_integer(value: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign. Return null on other input or overflow."""
    return F.when(value.rlike(r"^-?[0-9]++\z"), value.try_cast(data_type))
