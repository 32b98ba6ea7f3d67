"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailmill.plans import (
    administration,
    drilldowns,
    estimation,
    geography,
    live,
    load_stages,
    loading,
    movement,
    reports,
    upkeep,
)

_JOB_MODULES = (
    loading,
    load_stages,
    reports,
    drilldowns,
    upkeep,
    administration,
    movement,
    geography,
    estimation,
    live,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
