"""Job discovery, used by the CLI to look up jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from overbank import plans

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return the jobs from every module in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, member in vars(module).items():
        is_candidate = (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_candidate and list(inspect.signature(member).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = member
    return jobs
