"""Registry of the named queries in ``doctriage.plans``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from doctriage.plans import (
    corpus,
    crawl,
    ingest,
    learning,
    live,
    quality,
    ranking,
    terms,
)

PLAN_MODULES = (crawl, ingest, corpus, terms, ranking, quality, learning, live)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
