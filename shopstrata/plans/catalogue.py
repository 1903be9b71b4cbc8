"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopstrata.plans import (
    application,
    dashboard,
    enrichment,
    estimates,
    history,
    loads,
    marketing,
    predictions,
    reports,
    scores,
    streams,
    upkeep,
)

_JOB_MODULES = (
    application,
    reports,
    loads,
    upkeep,
    scores,
    history,
    dashboard,
    enrichment,
    streams,
)
_ANALYSIS_MODULES = (marketing, estimates, predictions)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_JOB_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
