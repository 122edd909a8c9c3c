"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` first convert values to the session time zone, which shifts
timestamps that fall in a daylight saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    date = timestamp.cast("date")
    hour = F.substring(timestamp.cast("string"), 12, 2).cast("int")
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.day(date), hour, F.lit(0), F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return (end - start).cast("long")
