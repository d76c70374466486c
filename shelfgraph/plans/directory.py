"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfgraph.plans import (
    documents,
    insights,
    loads,
    maintenance,
    models,
    monitors,
    operations,
    reads,
    structure,
    upserts,
)

JOB_MODULES = (
    loads,
    documents,
    upserts,
    maintenance,
    operations,
    monitors,
    reads,
    insights,
    structure,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in `JOB_MODULES`, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
