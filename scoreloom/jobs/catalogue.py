"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scoreloom.jobs import (
    analytics,
    curation,
    dimensions,
    facts,
    hierarchy,
    incremental,
    indexes,
    loading,
    quality,
    results,
    views,
    warehouse,
)

_JOB_MODULES = (
    loading,
    results,
    facts,
    curation,
    dimensions,
    views,
    indexes,
    hierarchy,
    quality,
    incremental,
    analytics,
    warehouse,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
