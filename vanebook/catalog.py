"""Catalog of the library's queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from vanebook import external
from vanebook.plans.feed import queries as feed
from vanebook.plans.imports import queries as imports
from vanebook.plans.models import queries as models
from vanebook.plans.readings import jobs
from vanebook.plans.readings import queries as readings
from vanebook.plans.registry import listings
from vanebook.plans.registry import queries as registry
from vanebook.plans.reports import queries as reports
from vanebook.streaming import queries as streaming


def get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Each query requires only a SparkSession and a folder of input tables.
QUERIES = get_public_functions(
    registry, listings, imports, reports, feed, readings, streaming, models
)

# Jobs override same-named queries, which only wrap them with example dates.
COMMANDS = QUERIES | get_public_functions(jobs, external)
