"""Catalog of all jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from vinculo.jobs import (
    analysis,
    diagnostics,
    figures,
    ingestion,
    linkage,
    maintenance,
    models,
    preparation,
    release,
    steps,
    streams,
    validation,
    workflow,
)

Job = Callable[..., DataFrame]

MODULES = (
    workflow,
    ingestion,
    preparation,
    linkage,
    release,
    validation,
    figures,
    diagnostics,
    analysis,
    models,
    maintenance,
    streams,
    steps,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
