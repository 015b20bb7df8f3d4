"""Discovery of the library's queries and jobs for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spanloom import jobs, learning, plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, by name."""
    queries = {}
    for package in (jobs, plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _takes_data_root(member):
                    queries[name] = member
    return queries


def _takes_data_root(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
