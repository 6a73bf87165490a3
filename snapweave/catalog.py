"""Discovery of the library's jobs and warehouse tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from snapweave import plans, streaming
from snapweave.sources.warehouse import TableSpec

Job = Callable[..., DataFrame]


def _import_job_modules() -> list[ModuleType]:
    return [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs registered in the ``JOBS`` of a ``plans`` or ``streaming`` module."""
    return {
        job.__name__: job
        for module in _import_job_modules()
        for job in getattr(module, "JOBS", ())
    }


def discover_tables() -> dict[str, TableSpec]:
    """Return all public table specs in the ``plans`` and ``streaming`` modules."""
    members = (
        member for module in _import_job_modules() for member in vars(module).items()
    )
    return {
        obj.name: obj
        for name, obj in members
        if isinstance(obj, TableSpec) and name[0] != "_"
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
