"""Registry mapping query names to functions for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripledger.plans import (
    audits,
    billing,
    downloads,
    estimates,
    files,
    ledgers,
    reports,
    runs,
    snapshots,
    streams,
)

MODULES = (
    runs,
    reports,
    ledgers,
    files,
    downloads,
    snapshots,
    audits,
    billing,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
