"""Column helpers for passing arbitrarily named input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")
