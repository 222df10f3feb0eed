"""Named queries, each taking a SparkSession and the directory containing the input tables.

Queries that write layers use a new scratch directory. To choose the output paths, call the
underlying job in ``kegstack.plans`` or ``kegstack.streaming`` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kegstack.queries import (
    bronze,
    estimates,
    fetching,
    gold,
    history,
    learning,
    matching,
    places,
    quality,
    runs,
    schedule,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    runs,
    schedule,
    fetching,
    bronze,
    silver,
    gold,
    history,
    quality,
    streams,
    estimates,
    places,
    matching,
    learning,
)


def catalogue() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
