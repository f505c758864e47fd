"""Registry of named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from civiclake.audits import queries as audits
from civiclake.layers import queries as layers
from civiclake.learning import queries as learning
from civiclake.plans import queries as plans
from civiclake.reports import queries as reports
from civiclake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the modules' public functions keyed by name, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_queries(plans, layers, audits, reports, streaming, learning)
