"""Discover the read-only analyses that can be run by name from the command line."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from caseledger import plans


def discover_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``caseledger.plans`` functions that take ``(spark, folder)``, by name."""
    analyses = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(importlib.import_module(module.name)).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "folder",
                ]:
                    analyses[name] = function
    return analyses
