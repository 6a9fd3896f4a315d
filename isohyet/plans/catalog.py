"""Registry of reports by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from isohyet.plans import (
    climate,
    estimates,
    feed,
    observations,
    quality,
    spatial,
    stations,
    upkeep,
)

Report = Callable[[SparkSession, str], DataFrame]


def get_all_reports() -> dict[str, Report]:
    """Return all reports in this package, keyed by name."""
    modules = (
        observations,
        stations,
        quality,
        upkeep,
        climate,
        spatial,
        estimates,
        feed,
    )
    return {
        name: report
        for module in modules
        for name, report in get_module_reports(module).items()
    }


def get_module_reports(module: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
