"""Job discovery. A job is a public function whose first two parameters are `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

_JOB_PACKAGE_NAMES = "crm customers finance ingest labels metrics plans products quality reports star streaming workbooks"
WAREHOUSE_PACKAGES = tuple(f"tallyhouse.{name}" for name in _JOB_PACKAGE_NAMES.split())


def discover_jobs(
    packages: Iterable[str] = WAREHOUSE_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the given packages, keyed by name and ordered by defining module."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                is_public = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and name[0] != "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
