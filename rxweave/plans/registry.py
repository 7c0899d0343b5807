"""Discovery of analysis functions by name for the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from rxweave import plans


def analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, folder, ...)``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "folder"]:
                registry[name] = function
    return registry
