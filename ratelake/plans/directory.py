"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratelake.plans import (
    etl,
    interchange,
    learning,
    maintenance,
    market,
    monitoring,
    quality,
    rates,
    sales,
    streams,
    year_to_date,
)

_MODULES = (
    etl,
    interchange,
    maintenance,
    rates,
    year_to_date,
    quality,
    sales,
    monitoring,
    market,
    learning,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
