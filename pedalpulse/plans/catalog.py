"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pedalpulse.plans import (
    actions,
    deliveries,
    insights,
    records,
    sensors,
    stations,
    trips,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        actions,
        sensors,
        deliveries,
        stations,
        trips,
        usage,
        insights,
        records,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
