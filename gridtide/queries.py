"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from gridtide import models, plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose only required parameters are ``spark`` and ``data_dir``, by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
