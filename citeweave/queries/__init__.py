"""Predefined queries over a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; ``citeweave.sources.tables`` lists the
tables in the directory. Queries that can be expressed in SQL have a matching ``<QUERY>_SQL`` constant:
a reference implementation in DuckDB's dialect that the tests compare the Spark result against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citeweave.queries import (
    bibliometrics,
    closure_breakdowns,
    dumps,
    reports,
    store_reads,
    store_writes,
    streams,
    triplets,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    dumps,
    store_reads,
    store_writes,
    reports,
    triplets,
    closure_breakdowns,
    bibliometrics,
    streams,
)


def get_available_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }
