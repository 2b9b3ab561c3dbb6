"""Ready-to-run queries, each a function of (spark, source).

The source is a `Shop` or an export directory. Queries only wire its tables and topics to
operators, and use its warehouse for anything they persist. For results that can be expressed in
SQL, `sql/` contains an independent DuckDB implementation named after the query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import (
    analytics,
    ingest,
    live,
    predictions,
    quality,
    reports,
    upkeep,
)
from ordertide.shop import Source


def all_queries() -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (reports, ingest, upkeep, quality, analytics, live, predictions)
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
