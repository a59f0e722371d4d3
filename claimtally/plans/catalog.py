"""Mapping of job names to functions, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimtally.plans import (
    analysis,
    discovery,
    expenses,
    ingestion,
    maintenance,
    quality,
    registry,
    reports,
    streams,
)

_MODULES = (
    reports,
    expenses,
    ingestion,
    discovery,
    registry,
    quality,
    analysis,
    maintenance,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
