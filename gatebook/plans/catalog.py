"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatebook.plans import (
    amendments,
    distributions,
    extracts,
    feed,
    loading,
    models,
    network,
    quality,
    rankings,
    records,
    reports,
    sketches,
    traffic,
    visitors,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    loading,
    quality,
    records,
    amendments,
    rankings,
    distributions,
    traffic,
    visitors,
    network,
    feed,
    sketches,
    models,
    extracts,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
