"""Discovery of the library's jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "models", "streaming", "drilldowns")


def discover_jobs() -> dict[str, Job]:
    """Scan the job modules for public functions whose first parameters are `spark` and `source`."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(job, module_info.name)
            }
    return jobs


def _is_job(candidate: object, module_name: str) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__module__ == module_name
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "source"]
    )
