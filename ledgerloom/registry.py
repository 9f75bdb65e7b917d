"""Registry of named queries, each taking a SparkSession and a landing archive path.

Each package exposes its queries as the public functions defined in its ``queries`` module.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import queries as analytics
from ledgerloom.audits import queries as audits
from ledgerloom.estimates import queries as estimates
from ledgerloom.incremental import queries as incremental
from ledgerloom.loads import queries as loads
from ledgerloom.models import queries as models
from ledgerloom.plans import queries as plans
from ledgerloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    plans, loads, incremental, audits, analytics, streaming, estimates, models
)
