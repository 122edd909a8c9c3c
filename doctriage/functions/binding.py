"""Helpers that prevent Catalyst from re-evaluating an expensive expression at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reuse it instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot do
    so for the output of a generator, even one that yields a single row.
    """
    return F.explode(F.array(value))
