"""Append-only staging backed by Parquet directories."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import datetime
from itertools import takewhile
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.families import Family, Registry
from gaugeline.functions.sql import with_columns, is_one_of, literal, union_all
from gaugeline.session import run_concurrently, gathered, is_small, create_empty_df
from gaugeline.storage.commits import Commit, CommitLog, new_write_id
from gaugeline.storage.paths import Location, StoragePath, escape_glob

OUTCOMES = "outcomes"
QUARANTINE = "quarantine"

# Commit metadata for a family or log: its `schema`, its most recent `writes`, and the number of the
# `earlier` commit that lists the preceding writes. Each write records its `append_no`, its `folder`, its
# minimum `processing_ts` (`oldest`), and the running maximum over it and all previous writes (`newest`).
_Dataset = _Write = dict[str, Any]
_WRITES_PER_COMMIT = 32
# Spark assigns a bounded number of files to each task, so this caps the rows a read task sorts or groups.
_ROWS_PER_FILE = 125_000


class AppendSummary(NamedTuple):
    """A family's latest append number and the minimum `processing_ts` across the requested appends."""

    append_no: int
    oldest: datetime | None


class Staging(Protocol):
    """The interface that jobs require of a staging backend."""

    spark: SparkSession

    def append(
        self,
        rows: Mapping[Family, DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically append rows to the tables named by their `staging_table` column, along with any logs."""

    def read(
        self,
        family: Family,
        tables: Collection[str] | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Return a family's rows, optionally filtered by staging table and by `processing_ts >= since`."""

    def appended_after(self, family: Family, append_no: int) -> AppendSummary:
        """Summarize a family's appends after `append_no`. Append numbers start at 1."""

    def log(self, name: str) -> DataFrame | None:
        """Return a log such as `OUTCOMES`, or None if it has never been written to."""


class StagingArea:
    """Parquet staging under `<location>/<family>/write=<number>-<id>/staging_table=<name>/`.

    Each family has its own schema. A run commits its logs and the rows of all families atomically,
    so the log of processed files is always consistent with the staged data.
    The `before_commit` hook runs after all data is written but before it is visible; if it raises,
    the commit is aborted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        self.spark = spark
        self._root = StoragePath(spark, location)
        self._commits = CommitLog(spark, location)
        self._before_commit = before_commit

    def append(
        self,
        rows: Mapping[Family, DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        base_commit = self._commits.latest()
        logs = logs or {}
        dfs_by_name = {**{family.name: df for family, df in rows.items()}, **logs}

        def append_to_dataset(name: str) -> _Dataset:
            dataset = base_commit.state.get(name) or _new_dataset(
                dfs_by_name[name].schema
            )
            stored_columns = {
                (field.name, field.dataType.simpleString())
                for field in StructType.fromJson(dataset["schema"])
            }
            if unknown_columns := set(dfs_by_name[name].dtypes) - stored_columns:
                raise ValueError(
                    f"{self._root}/{name} has no columns {sorted(unknown_columns)}"
                )
            write = self._write(
                name,
                _last_write(dataset)["append_no"] + 1,
                dfs_by_name[name],
                by_table=name not in logs,
            )
            dataset = _add_write(dataset, write)
            exceeds_limit = len(dataset["writes"]) > _WRITES_PER_COMMIT
            return (
                dataset
                | {"writes": dataset["writes"][-1:], "earlier": base_commit.number}
                if exceeds_limit
                else dataset
            )

        self._publish(
            dict(
                zip(
                    dfs_by_name,
                    run_concurrently(self.spark, append_to_dataset, dfs_by_name),
                )
            ),
            base_commit,
        )

    def rewrite(
        self,
        family: Family,
        transform: Callable[[DataFrame], DataFrame],
        since: datetime | None = None,
    ) -> None:
        """Rewrite a family's rows by applying `transform`. The old files remain until they are purged.

        If `since` is given, rewriting starts at the first append that has a row at or after that time.
        """
        base_commit = self._commits.latest()
        retained_dataset = dataset = _get_dataset(family, base_commit)
        df = transform(self._scan(family.name, dataset, since).drop("append_no"))
        write = self._write(
            family.name, _last_write(dataset)["append_no"], df, by_table=True
        )
        while retained_dataset["earlier"] and _has_rows_since(
            retained_dataset["writes"][0], since
        ):
            retained_dataset = self._commits.at(retained_dataset["earlier"]).state[
                family.name
            ]
        retained_writes = [
            prior_write
            for prior_write in retained_dataset["writes"]
            if not _has_rows_since(prior_write, since)
        ]
        retained_dataset = retained_dataset | {
            "schema": df.schema.jsonValue(),
            "writes": retained_writes,
        }
        self._publish({family.name: _add_write(retained_dataset, write)}, base_commit)

    def consolidate_logs(self) -> None:
        """Compact each log's per-run directories into a single directory with the same rows."""
        base_commit = self._commits.latest()
        changes = {}
        for name in {OUTCOMES, QUARANTINE} & set(base_commit.state):
            df = (
                self._scan(name, base_commit.state[name])
                .drop("append_no")
                .hint("rebalance")
            )
            write = self._write(
                name,
                _last_write(base_commit.state[name])["append_no"],
                df,
                by_table=False,
            )
            changes[name] = _add_write(_new_dataset(df.schema), write)
        self._publish(changes, base_commit)

    def read(
        self,
        family: Family,
        tables: Collection[str] | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        df = self._scan(
            family.name, _get_dataset(family, self._commits.latest()), since
        ).drop("append_no")
        df = df.where(f"processing_ts >= {literal(since)}") if since else df
        return df if tables is None else df.where(is_one_of("staging_table", tables))

    def read_all(self, registry: Registry) -> DataFrame:
        """Return the union of all families' rows.

        Each row includes its `family` and `append_no`. Appends are numbered per family, starting at 1.
        """
        commit = self._commits.latest()

        def read_family(family: Family) -> DataFrame:
            df = self._scan(family.name, _get_dataset(family, commit))
            return df.selectExpr(f"{literal(family.name)} AS family", "*")

        return union_all(run_concurrently(self.spark, read_family, registry))

    def appended_after(self, family: Family, append_no: int) -> AppendSummary:
        dataset = _get_dataset(family, self._commits.latest())
        later_writes = takewhile(
            lambda write: write["append_no"] > append_no,
            self._writes(family.name, dataset),
        )
        min_timestamps = [
            datetime.fromisoformat(write["oldest"])
            for write in later_writes
            if write["oldest"]
        ]
        return AppendSummary(
            _last_write(dataset)["append_no"], min(min_timestamps, default=None)
        )

    def log(self, name: str) -> DataFrame | None:
        dataset = self._commits.latest().state.get(name)
        return self._scan(name, dataset).drop("append_no") if dataset else None

    def unused_paths(self) -> list[str]:
        """List directories orphaned by failed or superseded writes. Purge them only when no job is running."""
        state = self._commits.latest().state
        referenced_paths = {
            f"{name}/{write['folder']}"
            for name, dataset in state.items()
            for write in self._writes(name, dataset)
        }
        return [
            f"{self._root}/{name}/{folder}"
            for name in self._root.names()
            for folder in (self._root / name).names()
            if folder.startswith("write=")
            and f"{name}/{folder}" not in referenced_paths
        ]

    def _write(
        self, name: str, append_no: int, df: DataFrame, by_table: bool
    ) -> _Write:
        folder = f"write={append_no}-{new_write_id()}"
        observation = Observation()
        metric_exprs = (
            "string(min(processing_ts)) AS oldest",
            "coalesce(string(max(processing_ts)), '') AS newest",
        )
        if by_table:
            df = gathered(df, "staging_table", is_small(df))
        writer = df.observe(observation, *map(F.expr, metric_exprs)).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.parquet(
            f"{self._root}/{name}/{folder}",
            partitionBy="staging_table" if by_table else None,
        )
        return {"append_no": append_no, "folder": folder, **observation.get}

    def _writes(self, name: str, dataset: _Dataset) -> Iterator[_Write]:
        """Yield a dataset's writes, newest first, loading older commits lazily."""
        yield from reversed(dataset["writes"])
        while dataset["earlier"]:
            dataset = self._commits.at(dataset["earlier"]).state[name]
            yield from reversed(dataset["writes"])

    def _publish(self, changes: Mapping[str, _Dataset], base_commit: Commit) -> None:
        if self._before_commit:
            self._before_commit()
        self._commits.commit({**base_commit.state, **changes}, after=base_commit)

    def _scan(
        self, name: str, dataset: _Dataset, since: datetime | None = None
    ) -> DataFrame:
        """Read a dataset with `append_no`. Empty writes and those older than `since` are pruned before file listing."""
        folder = f"{self._root}/{name}"
        schema = StructType.fromJson(dataset["schema"])
        recent_writes = takewhile(
            lambda write: _has_rows_since(write, since), self._writes(name, dataset)
        )
        paths = [
            escape_glob(f"{folder}/{write['folder']}")
            for write in recent_writes
            if write["oldest"]
        ]
        if not paths:
            return create_empty_df(self.spark, schema.add("append_no", "long"))
        df = (
            self.spark.read.schema(schema.add("write", "string"))
            .option("basePath", folder)
            .parquet(*paths)
        )
        return with_columns(
            df, append_no="CAST(substring_index(write, '-', 1) AS bigint)"
        ).drop("write")


def _new_dataset(schema: StructType) -> _Dataset:
    return {"schema": schema.jsonValue(), "writes": [], "earlier": None}


def _add_write(dataset: _Dataset, write: _Write) -> _Dataset:
    max_ts = max(write["newest"], _last_write(dataset)["newest"])
    return dataset | {"writes": [*dataset["writes"], write | {"newest": max_ts}]}


def _has_rows_since(write: _Write, since: datetime | None) -> bool:
    """Return whether this write or any earlier one has a row at or after `since`."""
    return (
        since is None
        or bool(write["newest"])
        and datetime.fromisoformat(write["newest"]) >= since
    )


def _get_dataset(family: Family, commit: Commit) -> _Dataset:
    return commit.state.get(family.name) or _new_dataset(
        StructType.fromDDL(family.staging_schema)
    )


def _last_write(dataset: _Dataset) -> _Write:
    return (
        dataset["writes"][-1] if dataset["writes"] else {"append_no": 0, "newest": ""}
    )
