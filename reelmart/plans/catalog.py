"""Discovery of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.plans import (
    analysis,
    dashboard,
    enrichment,
    forecasts,
    loading,
    quality,
    tables,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            tables,
            loading,
            dashboard,
            enrichment,
            quality,
            analysis,
            forecasts,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
