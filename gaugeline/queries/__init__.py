"""Predefined reports and jobs that run on a snapshot, each a function of `(spark, data_dir)`.

`data_dir` follows the layout described in `gaugeline.sources.snapshot` and is never modified. Jobs
that write run on copies in a new directory under `spark.checkpoint.dir`, with a fixed run timestamp.

A `NAME_SQL` constant next to the function `name` holds the equivalent DuckDB query over the same
tables. The two are implemented independently, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.queries import analytics, audits, cleaning, files, promotion, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name."""
    return {
        name: function
        for module in (files, cleaning, promotion, audits, analytics, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
