"""Helpers for Spark sessions, run timestamps, partition sizing and concurrent job submission."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Parquet compresses rows to a few bytes, so a task's memory use is estimated by row count.
TASK_ROWS = 500_000

_CONCURRENT_JOBS = 8
_SMALL_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("gaugeline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return _configure_listing_parallelism(
        (builder.master(master) if master else builder).getOrCreate()
    )


def _configure_listing_parallelism(spark: SparkSession) -> SparkSession:
    """Default to one file listing task per core. Spark's default of one task per path is much slower."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def resolve_run_timestamp(timestamp: datetime | None = None) -> datetime:
    """Return the timestamp applied to all rows of a run, as naive UTC. Defaults to the current time."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def num_tasks_for_bytes(spark: SparkSession, total_bytes: int = 0) -> int:
    """Return a task count that uses all cores and limits the bytes per task."""
    return max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES)


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Like `num_tasks_for_bytes`, but based on row count, for sorts and aggregations."""
    return max(num_tasks_for_bytes(spark), -(-row_count // TASK_ROWS))


def is_small(df: DataFrame) -> bool:
    """Return whether the plan's estimated size is so small that Spark would use one or two tasks. Runs no job."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= _SMALL_BYTES
    )


def gathered(df: DataFrame, column: str, is_small_input: bool) -> DataFrame:
    """Repartition by `column` for writing, splitting skewed values across tasks unless the input is small."""
    if is_small_input:
        # Rebalancing would coalesce to a single task that writes the files for all values sequentially.
        return df.repartition(num_tasks_for_bytes(df.sparkSession), column)
    return df.hint("rebalance", column)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for all items concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
