"""Keyed tables stored as Parquet directories, such as the production tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.families import CODE
from gaugeline.functions.sql import (
    with_columns,
    literal,
    quoted,
    quoted_list,
    aggregate_by,
    union_all,
)
from gaugeline.functions.values import is_well_formed
from gaugeline.operators.derivable import DerivableColumns
from gaugeline.operators.lookup import join_lookup, fits_broadcast
from gaugeline.operators.upsert import Updates, upsert
from gaugeline.session import (
    TASK_ROWS,
    gathered,
    is_small,
    create_empty_df,
    num_tasks_for_rows,
)
from gaugeline.storage.commits import Commit, CommitLog, new_write_id
from gaugeline.storage.paths import Location, StoragePath, escape_glob
from gaugeline.storage.scratch import HIGH_COMPRESSION_CODEC, Scratch, MaterializedRows

_PARTITION_COLUMN = "_part"
_TASK_COLUMN = "_task"
_HASH_PARTITIONS = 16
_SLICE_ROWS = TASK_ROWS // 2
# Estimated size of one (key hash, partition) row in a broadcast table.
_HASH_ROW_BYTES = 64


class Target(Protocol):
    """Interface that a production table must implement to be a promotion target."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def create(self, rows: DataFrame) -> Self:
        """Create the table from `rows`, which must have unique ids. Fails if the table exists."""

    def upsert(self, rows: DataFrame, updates: Sequence[str]) -> None:
        """Atomically upsert one row per id, creating the table if it doesn't exist."""

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Atomically delete the ids in `keys` and insert `rows`, whose ids must be a subset of `keys`."""


class KeyedTable:
    """A table with one row per key, stored as partitioned Parquet under `location`.

    Merges are copy-on-write: partitions that contain matching keys or receive new rows are rewritten
    and swapped in with a single commit. Only the key columns of other partitions are read. A row
    stays in the partition it was inserted into.

    `partition_by` is an expression of bounded cardinality whose values contain only letters, digits
    and dashes. It defaults to the production code, with all malformed codes in one partition, or to a
    hash of the key if there is no code column. The expression is persisted on the first write.

    Columns prefixed with `_` are internal metadata: they are stored and merged, but `read` omits them.
    `derivable` columns are stored in full, but omitted during shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        key: Sequence[str] = ("id",),
        partition_by: str | None = None,
        derivable: DerivableColumns | None = None,
    ) -> None:
        self.spark = spark
        self.key = tuple(key)
        self._root = StoragePath(spark, location)
        self._commits = CommitLog(spark, location)
        self._partition_by = partition_by
        self._derivable = derivable or DerivableColumns()

    def exists(self) -> bool:
        return bool(self._commits.latest().state)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later merges don't affect the returned DataFrame."""
        commit = self._commits.latest()
        if not commit.state:
            raise FileNotFoundError(f"There is no table at {self._root}")
        df = self._scan(commit, commit.state["partitions"])
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def create(self, rows: DataFrame) -> Self:
        base_commit = self._commits.latest()
        if base_commit.state:
            raise FileExistsError(f"There is a table at {self._root} already")
        code_expr = f"IF({is_well_formed(CODE)}, {CODE}, NULL)"
        partition_expr = _partition_name(
            self._partition_by or (code_expr if CODE in rows.columns else self._by_hash)
        )
        empty_commit = Commit(
            base_commit.number, {"partition_by": partition_expr, "partitions": {}}
        )
        derivable = self._derivable.within(rows)
        partitioned_df = derivable.omit(
            with_columns(rows, **{_PARTITION_COLUMN: partition_expr})
        )
        self._swap(
            empty_commit,
            (),
            derivable.restore(
                gathered(partitioned_df, _PARTITION_COLUMN, is_small(rows))
            ),
        )
        return self

    def upsert(self, rows: DataFrame, updates: Updates) -> None:
        if self.exists():
            self._rewrite(
                rows,
                lambda stored_df, source_df: upsert(
                    stored_df, source_df, updates, self._joined_on
                ),
            )
        else:
            self.create(rows)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        def apply_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            inserts_df = changes_df.where("_removed IS NULL").drop("_removed")
            return stored_df.join(changes_df, self._joined_on, "left_anti").unionByName(
                inserts_df, allowMissingColumns=True
            )

        deletes_df = keys.selectExpr(*map(quoted, self.key), "true AS _removed")
        self._rewrite(
            rows.unionByName(deletes_df, allowMissingColumns=True), apply_changes
        )

    def unused_paths(self) -> list[str]:
        """List paths orphaned by aborted or superseded writes. Delete them only while no job is running."""
        partitions = self._commits.latest().state.get("partitions", {})
        active_dirs, unused = set(partitions.values()), []
        for write_dir in self._root.names():
            if write_dir in active_dirs:
                stale_partitions = (
                    value
                    for value in self._partitions_in(write_dir)
                    if partitions.get(value) != write_dir
                )
                unused += [self._path(write_dir, value) for value in stale_partitions]
            elif write_dir.startswith("_write="):
                unused.append(f"{self._root}/{write_dir}")
        return unused

    @property
    def _by_hash(self) -> str:
        return f"pmod(xxhash64({quoted_list(self.key)}), {_HASH_PARTITIONS})"

    @property
    def _joined_on(self) -> list[str]:
        """Join keys. Including the task column reuses the partitioning from `_dealt` and avoids another shuffle."""
        return [*self.key, _TASK_COLUMN]

    def _rewrite(
        self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by `rows`, using `merge` to combine their stored rows with `rows`."""
        base_commit = self._commits.latest()
        schema_df = self._scan(base_commit, ())
        missing_columns = {
            name: "NULL"
            for name in schema_df.columns
            if name not in (*rows.columns, _PARTITION_COLUMN)
        }
        partitioned_df = with_columns(
            with_columns(rows, **missing_columns),
            **{_PARTITION_COLUMN: base_commit.state["partition_by"]},
        ).drop(*missing_columns)
        derivable = self._derivable.within(schema_df, rows)
        with Scratch(self.spark) as scratch:
            materialized = scratch.store(
                derivable.omit(partitioned_df),
                codec=HIGH_COMPRESSION_CODEC,
                own=f"collect_set({_PARTITION_COLUMN})",
            )
            source_df, affected_partitions = (
                materialized.rows,
                base_commit.state["partitions"].keys() & materialized.measured["own"],
            )
            if mismatched_keys := self._strays(
                derivable.restore(source_df), materialized.count, base_commit, scratch
            ):
                joined_df = derivable.omit(
                    join_lookup(
                        derivable.restore(source_df), mismatched_keys, self.key, "left"
                    )
                )
                source_df = with_columns(
                    joined_df,
                    **{_PARTITION_COLUMN: f"coalesce(_held_in, {_PARTITION_COLUMN})"},
                ).select(*map(quoted, source_df.columns))
                affected_partitions |= set(mismatched_keys.measured["partitions"])
            stored_df = self._scan(base_commit, affected_partitions)
            is_large = materialized.count > _SLICE_ROWS or not is_small(stored_df)
            row_counts = (
                _count_rows_per_partition(stored_df, materialized.rows)
                if is_large
                else {}
            )
            join_sides = self._dealt(
                [derivable.omit(stored_df), source_df], derivable, row_counts
            )
            self._swap(
                base_commit, affected_partitions, merge(*join_sides).drop(_TASK_COLUMN)
            )

    def _strays(
        self,
        source_df: DataFrame,
        source_count: int,
        base_commit: Commit,
        scratch: Scratch,
    ) -> MaterializedRows | None:
        """Find keys whose stored partition (`_held_in`) differs from the source's, e.g. after a code was edited.

        The first pass compares only key hashes. A collision is harmless: it just returns an extra key.
        """
        key_columns = list(map(quoted, self.key))
        join_sides = [
            df.select(*key_columns, _PARTITION_COLUMN)
            for df in (
                self._scan(base_commit, base_commit.state["partitions"]),
                source_df,
            )
        ]
        is_hash_partitioned = base_commit.state["partition_by"] == _partition_name(
            self._by_hash
        )
        if not source_count or (
            is_hash_partitioned and join_sides[0].dtypes == join_sides[1].dtypes
        ):
            return None
        hash_expr = f"{self._key_hash(join_sides, DerivableColumns())} AS _hash"
        stored_keys_df = join_sides[0].selectExpr(
            *key_columns, hash_expr, f"{_PARTITION_COLUMN} AS _held_in"
        )
        source_hashes = MaterializedRows(
            join_sides[1].selectExpr(hash_expr, _PARTITION_COLUMN),
            source_count,
            source_count * _HASH_ROW_BYTES,
            {},
        )
        joined_df = stored_keys_df.join(
            source_hashes.rows.hint(
                "broadcast" if fits_broadcast(source_hashes) else "merge"
            ),
            "_hash",
        )
        mismatched_hashes = scratch.store(
            joined_df.where(f"_held_in != {_PARTITION_COLUMN}").select("_hash")
        )
        if not mismatched_hashes.count:
            return None
        source_type_casts = (
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, (_, dtype) in zip(key_columns, join_sides[1].dtypes)
        )
        mismatched_df = (
            join_lookup(stored_keys_df, mismatched_hashes, ["_hash"], "left_semi")
            .selectExpr(*source_type_casts, "_held_in")
            .distinct()
        )
        return scratch.store(mismatched_df, partitions="collect_set(_held_in)")

    def _dealt(
        self,
        pruned_dfs: Sequence[DataFrame],
        derivable: DerivableColumns,
        row_counts: dict[str, int],
    ) -> list[DataFrame]:
        """Shuffle by table partition once for both the join and the write, salting large partitions by key hash."""
        num_tasks, task_expr = (
            num_tasks_for_rows(self.spark, sum(row_counts.values())),
            f"hash({_PARTITION_COLUMN})",
        )
        slice_count_entries = ", ".join(
            f"{literal(partition)}, {-(-n // _SLICE_ROWS)}"
            for partition, n in row_counts.items()
            if n > _SLICE_ROWS
        )
        if slice_count_entries:
            slice_count_expr = (
                f"try_element_at(map({slice_count_entries}), {_PARTITION_COLUMN})"
            )
            task_expr += f" + coalesce(pmod({self._key_hash(pruned_dfs, derivable)}, {slice_count_expr}), 0)"
        dfs_with_task_id = (
            with_columns(df, **{_TASK_COLUMN: f"int(pmod({task_expr}, {num_tasks}))"})
            for df in pruned_dfs
        )
        return [
            derivable.restore(df.repartitionById(num_tasks, F.col(_TASK_COLUMN)))
            for df in dfs_with_task_id
        ]

    def _key_hash(
        self, join_sides: Sequence[DataFrame], derivable: DerivableColumns
    ) -> str:
        """Return a SQL expression that hashes the key after casting it to the common types a join would use."""
        key_dtypes = union_all(
            df.select(*map(quoted, self.key)) for df in join_sides
        ).dtypes
        return f"xxhash64({', '.join(f'CAST({derivable.restored(name)} AS {dtype})' for name, dtype in key_dtypes)})"

    def _scan(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(commit.state["schema"])
        if not partitions:
            return create_empty_df(self.spark, schema)
        paths = (
            escape_glob(self._path(commit.state["partitions"][value], value))
            for value in partitions
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self._root))
            .parquet(*paths)
            .drop("_write")
        )

    def _swap(
        self, base_commit: Commit, replaced_partitions: Collection[str], rows: DataFrame
    ) -> None:
        write_dir = f"_write={new_write_id()}"
        rows.write.parquet(
            f"{self._root}/{write_dir}",
            partitionBy=_PARTITION_COLUMN,
            compression=HIGH_COMPRESSION_CODEC,
        )
        unchanged_partitions = {
            value: folder
            for value, folder in base_commit.state["partitions"].items()
            if value not in replaced_partitions
        }
        partitions = unchanged_partitions | dict.fromkeys(
            self._partitions_in(write_dir), write_dir
        )
        self._commits.commit(
            base_commit.state
            | {"schema": rows.schema.jsonValue(), "partitions": partitions},
            after=base_commit,
        )

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in (self._root / write_dir).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _path(self, write_dir: str, partition: str) -> str:
        return f"{self._root}/{write_dir}/{_PARTITION_COLUMN}={partition}"


def _partition_name(expr: str) -> str:
    return f"coalesce(string({expr}), 'other')"


def _union_stored_and_incoming(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return union_all(
        [
            with_columns(stored_df, _incoming="false"),
            with_columns(source_df, _incoming="true"),
        ]
    )


def _count_rows_per_partition(*dfs: DataFrame) -> dict[str, int]:
    return dict(
        aggregate_by(
            union_all(df.select(_PARTITION_COLUMN) for df in dfs),
            [_PARTITION_COLUMN],
            rows="count(1)",
        ).collect()
    )
