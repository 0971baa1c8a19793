"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from storepulse.plans import (
    alerting,
    dashboard,
    demand,
    performance,
    predictions,
    prospects,
    quality,
    single_rules,
    single_variables,
    steps,
    uploads,
)

_MODULES = (
    dashboard,
    alerting,
    uploads,
    quality,
    performance,
    prospects,
    demand,
    predictions,
    single_rules,
    single_variables,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
