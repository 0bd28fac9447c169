"""Staging and production tables in a relational database, accessed over JDBC.

Spark's JDBC writer commits per task, so a failed or retried task could leave partial or duplicate
data. To avoid this, Spark loads work tables in parallel, and a single database transaction then
copies their rows into the target tables.

The statements are standard SQL, tested on Apache Derby and written to be compatible with
PostgreSQL. All identifiers are quoted and therefore case-sensitive.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import batched, chain, pairwise
from typing import Any, NamedTuple, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gaugeline.families import CODE, Family
from gaugeline.functions.sql import with_columns, quoted, union_all
from gaugeline.functions.values import STAGING_PREFIX
from gaugeline.session import run_concurrently, create_empty_df
from gaugeline.storage.scratch import Scratch
from gaugeline.storage.staging import AppendSummary

_LINEAGE_COLUMNS = {
    "source_file": "CAST(NULL AS STRING)",
    "row_no": "CAST(NULL AS BIGINT)",
}
_TABLE_NAME_PATTERN = re.compile(
    rf"(?P<table>{STAGING_PREFIX}(?P<letters>..).*?)(?:_(?P<family>[A-Z]{{2}}))?"
)
_LOAD_ATTEMPTS = 3
_TABLES_PER_READ = 12
_APPENDS_TABLE = "ingest_appends"


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _quote_identifiers(identifiers: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, identifiers))


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _timestamp_literal(value: datetime) -> str:
    return f"CAST('{value.isoformat(sep=' ')}' AS TIMESTAMP)"


def _build_range_predicates(column: str, boundaries: Sequence[str]) -> list[str] | None:
    """Return predicates that partition all rows at the ascending `boundaries`, or None if there are none."""
    if not boundaries:
        return None
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {boundaries[-1]}",
    ]


def _create_index_sql(table: str, column: str) -> str:
    return f'CREATE INDEX "index_{uuid.uuid4().hex}" ON {table} ({_quote_identifier(column)})'


class WorkTable(NamedTuple):
    """A loaded work table's quoted name and the metrics that `Scratch.store` computed for its `measures`."""

    name: str
    measured: Mapping[str, Any]


@dataclass(frozen=True)
class Database:
    """A JDBC database. Each task reads about `task_rows` rows, with at most `connections` concurrent tasks per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    task_rows: int = 100_000

    def tables(self, schema: str | None = None) -> list[str]:
        """Return the table names in `schema`, which defaults to the connection's current schema."""
        with closing(self._connect()) as connection:
            schema = schema or connection.getSchema()
            result_set = connection.getMetaData().getTables(None, schema, "%", None)
            names = []
            while result_set.next():
                if (
                    result_set.getString("TABLE_TYPE").endswith("TABLE")
                    and result_set.getString("TABLE_SCHEM") == schema
                ):
                    names.append(result_set.getString("TABLE_NAME"))
        return sorted(names)

    def read(self, table: str) -> DataFrame:
        return self._read(_quote_identifier(table))

    def query(self, sql: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a query result, with one partition per predicate if any are given."""
        return self._read(f"({sql}) AS selected", predicates)

    def first_rows(self, queries: Iterable[str]) -> list[list[str | None]]:
        """Run single-row queries, such as aggregates, and return their values as strings."""
        with (
            closing(self._connect()) as connection,
            closing(connection.createStatement()) as statement,
        ):
            rows = []
            for query in queries:
                result_set = statement.executeQuery(query)
                result_set.next()
                rows.append(
                    [
                        result_set.getString(i + 1)
                        for i in range(result_set.getMetaData().getColumnCount())
                    ]
                )
        return rows

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], object]]:
        """Yield a function that executes statements in one transaction. Commit on success, roll back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def work_table(
        self, rows: DataFrame, key_columns: Sequence[str] = (), **measures: str
    ) -> Iterator[WorkTable]:
        """Load rows into a new work table, yield it, and drop it on exit. The rows are computed only once.

        `key_columns` lists short, non-null string columns that the database must be able to compare.
        All other string columns use an unbounded text type.

        If an executor is lost just after a task commits, the task is retried and inserts duplicates.
        A row count check detects this, and the load is retried into a new table.
        """
        with Scratch(self.spark) as scratch:
            materialized = scratch.store(rows, **measures)
            for _ in range(_LOAD_ATTEMPTS):
                table = f"work_{uuid.uuid4().hex}"
                try:
                    self._load(materialized.rows, _quote_identifier(table), key_columns)
                    if self.first_rows(
                        [f"SELECT COUNT(*) FROM {_quote_identifier(table)}"]
                    ) == [[str(materialized.count)]]:
                        yield WorkTable(_quote_identifier(table), materialized.measured)
                        return
                finally:
                    if table in self.tables():
                        with self.transaction() as execute:
                            execute(f"DROP TABLE {_quote_identifier(table)}")
        raise RuntimeError(
            f"{_LOAD_ATTEMPTS} loads in a row did not give the {materialized.count} rows sent"
        )

    def _load(self, rows: DataFrame, table: str, key_columns: Sequence[str]) -> None:
        properties = {"batchsize": "10000", **self.properties}
        rows = rows.repartition(self.connections)
        if key_columns:
            # Inserting in key order speeds up index builds and lookups.
            rows = rows.sortWithinPartitions(*key_columns)
            properties["createTableColumnTypes"] = ", ".join(
                f"{key} VARCHAR(255)" for key in key_columns
            )
        rows.write.jdbc(self.url, table, properties=properties)

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        if self.url.startswith("jdbc:derby:"):
            # Disable predicate pushdown because Derby can't compare unbounded text columns.
            properties["pushDownPredicate"] = "false"
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


class _InsertSpec(NamedTuple):
    """An INSERT ... SELECT from a work table: the target `table`, its `columns` and the `select` query."""

    table: str
    columns: str
    select: str


@dataclass(frozen=True)
class DatabaseStaging:
    """Staging with one database table per family and routing code, created on first write.

    Tables are named like `stg_AB104`, or `stg_AB104_CD` if `suffixes` is enabled and the files' family
    differs from the one implied by the code. Each has the family's data columns and `processing_ts`.
    With `header_names`, data columns are named after the source file headers, such as `Unit ID`.

    Set `lineage` to also store `source_file` and `row_no`. Promotion needs them to identify the latest
    row within a run and to distinguish files in averages; without them a run is treated as one file.
    """

    database: Database
    lineage: bool = False
    header_names: bool = False
    suffixes: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    def append(
        self,
        rows: Mapping[Family, DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        with ExitStack() as exit_stack:
            loaders = [
                partial(self._load_rows, family, df) for family, df in rows.items()
            ]
            loaders += [
                partial(self._load_log, name, df) for name, df in (logs or {}).items()
            ]
            inserts = run_concurrently(
                self.spark, lambda loader: loader(exit_stack), loaders
            )
            existing_tables = set(self.database.tables())
            with self.database.transaction() as execute:
                for table, columns, query in chain.from_iterable(inserts):
                    if table not in existing_tables:
                        execute(
                            f"CREATE TABLE {_quote_identifier(table)} ({columns}) AS {query} WITH NO DATA"
                        )
                        existing_tables.add(table)
                    execute(
                        f"INSERT INTO {_quote_identifier(table)} ({columns}) {query}"
                    )

    def read(
        self,
        family: Family,
        tables: Collection[str] | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        family_tables = {
            match.string: match["table"]
            for match in filter(
                None, map(_TABLE_NAME_PATTERN.fullmatch, self.database.tables())
            )
            if (match["family"] or match["letters"]) == family.name
            and (tables is None or match["table"] in tables)
        }
        return self.read_tables(family, family_tables, since)

    def read_tables(
        self, family: Family, tables: Mapping[str, str], since: datetime | None = None
    ) -> DataFrame:
        """Read arbitrary database tables as rows of `family`. `tables` maps each name to its `staging_table`.

        Small tables are batched into one task. Large tables are partitioned by row number if it is
        available, and by `processing_ts` otherwise.
        """
        columns = ", ".join(
            f"{_quote_identifier(db_column)} AS {_quote_identifier(column)}"
            for column, db_column in self._columns(family).items()
        )
        where_clause = (
            f' WHERE "processing_ts" >= {_timestamp_literal(since)}' if since else ""
        )
        aggregates = 'COUNT(*), MIN("processing_ts"), MAX("processing_ts")'
        table_stats = self.database.first_rows(
            f"SELECT {aggregates} FROM {_quote_identifier(table)}{where_clause}"
            for table in tables
        )
        read_specs, small_table_queries = [], []
        for (table, staging_table), (count, min_ts, max_ts) in zip(
            tables.items(), table_stats
        ):
            staging_table_expr = (
                f'CAST({_text(staging_table)} AS VARCHAR(255)) AS "staging_table"'
            )
            query = f"SELECT {columns}, {staging_table_expr} FROM {_quote_identifier(table)}{where_clause}"
            if int(count) > self.database.task_rows // _TABLES_PER_READ:
                read_specs.append((query, self._divide(int(count), min_ts, max_ts)))
            elif int(count):
                small_table_queries.append(query)
        read_specs += [
            (" UNION ALL ".join(batch), None)
            for batch in batched(small_table_queries, _TABLES_PER_READ)
        ]
        if not read_specs:
            return create_empty_df(self.spark, family.staging_schema)
        df = union_all(
            run_concurrently(
                self.spark, lambda spec: self.database.query(*spec), read_specs
            )
        )
        return df if self.lineage else with_columns(df, **_LINEAGE_COLUMNS)

    def appended_after(self, family: Family, append_no: int) -> AppendSummary:
        if _APPENDS_TABLE not in self.database.tables():
            return AppendSummary(append_no, None)
        later_appends = f'{_quote_identifier(_APPENDS_TABLE)} WHERE "family" = {_text(family.name)} AND "append_no" > {append_no}'
        ((last_append_no, min_ts),) = self.database.first_rows(
            [f'SELECT MAX("append_no"), MIN("oldest") FROM {later_appends}']
        )
        return AppendSummary(
            int(last_append_no or append_no), min_ts and datetime.fromisoformat(min_ts)
        )

    def log(self, name: str) -> DataFrame | None:
        table = _log_table_name(name)
        return self.database.read(table) if table in self.database.tables() else None

    def _columns(self, family: Family) -> dict[str, str]:
        """Map each stored DataFrame column to its database column name."""
        data_columns = dict(
            zip(family.columns, family.header if self.header_names else family.columns)
        )
        return data_columns | {
            column: column
            for column in ("processing_ts", *(_LINEAGE_COLUMNS if self.lineage else ()))
        }

    def _divide(
        self, count: int, min_ts: str | None, max_ts: str | None
    ) -> list[str] | None:
        num_partitions = min(
            -(-count // self.database.task_rows), self.database.connections
        )
        if self.lineage:
            return _build_range_predicates(
                f'MOD("row_no", {num_partitions})',
                list(map(str, range(1, num_partitions))),
            )
        if min_ts == max_ts:
            return None
        start = datetime.fromisoformat(min_ts)
        end = datetime.fromisoformat(max_ts)
        return _build_range_predicates(
            '"processing_ts"',
            [
                _timestamp_literal(start + (end - start) * i / num_partitions)
                for i in range(1, num_partitions)
            ],
        )

    def _load_rows(
        self, family: Family, rows: DataFrame, exit_stack: ExitStack
    ) -> list[_InsertSpec]:
        """Load a family's rows. Return one insert per target table (at most 676,000) and one to record the append."""
        columns = self._columns(family)
        rows = rows.selectExpr(*map(quoted, columns), "staging_table")
        work_table, metrics = exit_stack.enter_context(
            self.database.work_table(
                rows, ("staging_table", CODE), tables="collect_set(staging_table)"
            )
        )
        with self.database.transaction() as execute:
            execute(_create_index_sql(work_table, "staging_table"))
        inserts = [
            _InsertSpec(
                _table_name(family, table) if self.suffixes else table,
                _quote_identifiers(columns.values()),
                f'SELECT {_quote_identifiers(columns)} FROM {work_table} WHERE "staging_table" = {_text(table)}',
            )
            for table in metrics["tables"]
        ]
        append_record = f'{_text(family.name)}, {self.appended_after(family, 0).append_no + 1}, MIN("processing_ts")'
        return [
            *inserts,
            _InsertSpec(
                _APPENDS_TABLE,
                '"family", "append_no", "oldest"',
                f"SELECT {append_record} FROM {work_table}",
            ),
        ]

    def _load_log(
        self, name: str, rows: DataFrame, exit_stack: ExitStack
    ) -> list[_InsertSpec]:
        # Logs include content from malformed files, and PostgreSQL rejects text containing NUL characters.
        templates_by_dtype = {
            "array<string>": "to_json({})",
            "string": r"replace({}, chr(0), '\\0')",
        }
        text_exprs = {
            column: templates_by_dtype[dtype].format(quoted(column))
            for column, dtype in rows.dtypes
            if dtype in templates_by_dtype
        }
        sanitized_df = with_columns(rows, **text_exprs)
        work_table, _ = exit_stack.enter_context(self.database.work_table(sanitized_df))
        return [
            _InsertSpec(
                _log_table_name(name),
                _quote_identifiers(sanitized_df.columns),
                f"SELECT {_quote_identifiers(sanitized_df.columns)} FROM {work_table}",
            )
        ]


def _table_name(family: Family, staging_table: str) -> str:
    matches_family = staging_table.startswith(STAGING_PREFIX + family.name)
    return staging_table if matches_family else f"{staging_table}_{family.name}"


def _log_table_name(log_name: str) -> str:
    return f"ingest_{log_name}"


@dataclass(frozen=True)
class DatabaseTable:
    """A production database table keyed by `id`. `name` may be schema-qualified, as in `plant.units`."""

    database: Database
    name: str

    def exists(self) -> bool:
        schema, _, table = self.name.rpartition(".")
        return table in self.database.tables(schema)

    def read(self) -> DataFrame:
        """Read in parallel, range-partitioned by `id`. IDs are hashes, so the partitions are evenly sized."""
        num_partitions = self.database.connections
        boundaries = [
            _text(f"{i * 0x10000 // num_partitions:04x}")
            for i in range(1, num_partitions)
        ]
        return self.database.query(
            f"SELECT * FROM {self._quoted}", _build_range_predicates('"id"', boundaries)
        )

    def create(self, rows: DataFrame) -> Self:
        table = self._quoted
        index = _quote_identifier(self.name.rpartition(".")[2] + "_id")
        with (
            self._work_table(rows) as (work_table, _),
            self.database.transaction() as execute,
        ):
            execute(f"CREATE TABLE {table} AS SELECT * FROM {work_table} WITH NO DATA")
            execute(f"INSERT INTO {table} SELECT * FROM {work_table}")
            execute(f'CREATE UNIQUE INDEX {index} ON {table} ("id")')
        return self

    def upsert(self, rows: DataFrame, update_columns: Sequence[str]) -> None:
        if not self.exists():
            self.create(rows)
            return
        table = self._quoted
        columns = _quote_identifiers(rows.columns)
        join_condition = 'incoming."id" = existing."id"'
        # Avoid MERGE: older PostgreSQL versions lack it, and Derby's implementation skips check constraints.
        with (
            self._work_table(rows) as (work_table, _),
            self.database.transaction() as execute,
        ):
            execute(_create_index_sql(work_table, "id"))
            if update_columns:
                assignments = ", ".join(
                    f"{column} = (SELECT incoming.{column} FROM {work_table} incoming WHERE {join_condition})"
                    for column in map(_quote_identifier, update_columns)
                )
                execute(
                    f'UPDATE {table} existing SET {assignments} WHERE "id" IN (SELECT "id" FROM {work_table})'
                )
            execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {work_table} incoming "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} existing WHERE {join_condition})"
            )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        columns = _quote_identifiers(rows.columns)
        with (
            self._work_table(keys.select("id")) as (deletes_table, _),
            self._work_table(rows) as (inserts_table, _),
            self.database.transaction() as execute,
        ):
            execute(
                f'DELETE FROM {self._quoted} WHERE "id" IN (SELECT "id" FROM {deletes_table})'
            )
            execute(
                f"INSERT INTO {self._quoted} ({columns}) SELECT {columns} FROM {inserts_table}"
            )

    @property
    def _quoted(self) -> str:
        return ".".join(map(_quote_identifier, self.name.rsplit(".", 1)))

    def _work_table(self, rows: DataFrame) -> AbstractContextManager[WorkTable]:
        return self.database.work_table(
            rows, [key for key in ("id", CODE) if key in rows.columns]
        )
