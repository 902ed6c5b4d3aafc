"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline.queries import (
    anomalies,
    builds,
    live,
    loading,
    lookups,
    places,
    predictions,
    reports,
    tracks,
    trajectories,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        loading,
        reports,
        tracks,
        anomalies,
        builds,
        lookups,
        trajectories,
        places,
        live,
        predictions,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
