"""Query discovery and lookup by name."""

import inspect

from flowweir.queries import (
    attacks,
    deliveries,
    detectors,
    drift,
    estimates,
    preparation,
    quality,
    runs,
    samples,
    scoring,
    streams,
    threats,
    training,
    warehouse,
)
from flowweir.queries.common import Query

QUERY_MODULES = (
    deliveries,
    preparation,
    quality,
    warehouse,
    attacks,
    threats,
    estimates,
    drift,
    samples,
    training,
    scoring,
    runs,
    detectors,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Every public function defined in a query module is a query."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, which omits any generated ID, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
