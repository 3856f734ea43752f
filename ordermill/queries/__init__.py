"""Named queries over an archive folder. Each is a function of ``(spark, archive)``.

A query either reports on the archived tables, or runs a job on them end to end in a scratch folder
and returns the job's output. Results use portable types, with money as doubles and dates as ISO
strings. ``sql/`` contains DuckDB equivalents of most queries.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    business,
    cleaning,
    daily_job,
    estimates,
    exposure,
    maintenance,
    quality,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    cleaning,
    steps,
    daily_job,
    quality,
    exposure,
    maintenance,
    business,
    streams,
    estimates,
)


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
