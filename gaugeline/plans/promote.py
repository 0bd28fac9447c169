"""Promote staged rows to the production tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from itertools import takewhile
from operator import eq
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from gaugeline.families import STAGED_ORDER, Family
from gaugeline.functions.sql import with_columns, literal, quoted_list, aggregate_by
from gaugeline.functions.values import hashed_key
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.shape import STANDARD_SHAPES, Candidates, Shape, Transform
from gaugeline.operators.upsert import latest
from gaugeline.session import run_concurrently, resolve_run_timestamp
from gaugeline.storage.commits import CommitLog
from gaugeline.storage.database import Database, DatabaseStaging, DatabaseTable
from gaugeline.storage.paths import Location, escape_glob
from gaugeline.storage.scratch import Scratch
from gaugeline.storage.staging import Staging
from gaugeline.storage.tables import KeyedTable, Target

# Up to this many months, rescanning the source for each is cheaper than partitioning it by month first.
_RESCANNED_MONTHS = 6


class DuplicateIdError(ValueError):
    """Raised when multiple staged rows share an id and `on_duplicate` is "error"."""


def get_production_table(
    spark: SparkSession,
    production: Location | Database,
    family: Family,
    names: Mapping[str, str] | None = None,
) -> Target:
    """Return a family's table in a production directory or database.

    The name defaults to `<family>_production`, such as `ab_production`, unless overridden in `names`.
    """
    table_name = (names or {}).get(family.name, f"{family.name.lower()}_production")
    if isinstance(production, Database):
        return DatabaseTable(production, table_name)
    shape = STANDARD_SHAPES.get(family)
    return KeyedTable(
        spark, f"{production}/{table_name}", derivable=shape and shape.derivable
    )


def select_latest_candidates(
    candidates: Candidates, clock: datetime | None = None, *, for_join: bool = False
) -> DataFrame:
    """Return the latest candidate for each id, ready for insertion.

    `for_join` groups by the id rather than the cheaper unhashed key, so that a join on id reuses the shuffle.
    """
    if for_join or candidates.unhashed is None:
        latest_df = latest(candidates.rows, ["id"])
    else:
        latest_df = with_columns(
            latest(candidates.unhashed, ["id"]), id=hashed_key("id")
        )
    return with_columns(
        latest_df.drop(*STAGED_ORDER), updated_at=literal(resolve_run_timestamp(clock))
    )


def promote(
    source_df: DataFrame,
    target: Target,
    transform: Transform,
    clock: datetime | None = None,
    *,
    on_duplicate: Literal["latest", "error"] = "latest",
) -> None:
    """Apply `transform` to staged rows and atomically upsert them into `target`.

    The latest staged row is kept for each id, so reloads and reruns are safe. It overwrites the
    readings of an existing id, even with nulls. `updated_at` is set only on insert.
    """
    if on_duplicate not in ("latest", "error"):
        raise ValueError(
            f"on_duplicate must be 'latest' or 'error', not {on_duplicate!r}"
        )
    candidates = transform(source_df)
    if on_duplicate == "error":
        duplicate = (
            aggregate_by(candidates.rows, ["id"], rows="count(1)")
            .where("rows > 1")
            .first()
        )
        if duplicate:
            raise DuplicateIdError(
                f"{duplicate.rows} staged rows have the id {duplicate.id}"
            )
    target.upsert(select_latest_candidates(candidates, clock), candidates.updates)


def promote_all(
    staging: Staging,
    production: Location | Database,
    transforms: Mapping[Family, Transform] = STANDARD_SHAPES,
    clock: datetime | None = None,
    *,
    tables: Collection[str] | None = None,
    since: datetime | None = None,
    names: Mapping[str, str] | None = None,
) -> dict[Family, Target]:
    """Promote each family into its table in `production`, and return those tables.

    `tables` selects specific staging tables, and `since` skips rows staged and promoted earlier.
    `names` maps a family name to its target table name, such as `plant.units` in a database.
    Merges are atomic per family, not across families. Rerun the job after a failure.
    """
    clock = resolve_run_timestamp(clock)
    targets = {
        family: get_production_table(staging.spark, production, family, names)
        for family in transforms
    }

    def promote_family(family: Family) -> None:
        staged_df = staging.read(family, tables, since and resolve_run_timestamp(since))
        promote(staged_df, targets[family], transforms[family], clock)

    run_concurrently(staging.spark, promote_family, targets)
    return targets


def promote_new_rows(
    staging: Staging,
    production: Location | Database,
    checkpoint_path: Location,
    transforms: Mapping[Family, Transform] = STANDARD_SHAPES,
    clock: datetime | None = None,
    *,
    names: Mapping[str, str] | None = None,
) -> bool:
    """Promote rows appended since the last checkpoint, and return whether there were any.

    Progress is tracked by append number, not timestamp. New rows are deduplicated against all rows
    staged with the same or a later timestamp, so late-arriving data never overwrites newer data.
    An interrupted call commits no checkpoint, and the next call reprocesses its rows.
    """
    clock = resolve_run_timestamp(clock)
    commit_log = CommitLog(staging.spark, checkpoint_path)
    last_commit = commit_log.latest()
    new_appends = {
        family: staging.appended_after(family, last_commit.state.get(family.name, 0))
        for family in transforms
    }
    pending_families = [
        family for family, appended in new_appends.items() if appended.oldest
    ]
    if not pending_families:
        return False

    def promote_family(family: Family) -> None:
        target = get_production_table(staging.spark, production, family, names)
        promote(
            staging.read(family, since=new_appends[family].oldest),
            target,
            transforms[family],
            clock,
        )

    run_concurrently(staging.spark, promote_family, pending_families)
    commit_log.commit(
        last_commit.state
        | {family.name: appended.append_no for family, appended in new_appends.items()},
        after=last_commit,
    )
    return True


def promote_header_named_tables(
    database: Database,
    tables: Collection[str],
    family: Family,
    target_name: str,
    clock: datetime | None = None,
    transform: Transform | None = None,
) -> DatabaseTable:
    """Promote externally loaded staging tables into the existing table `target_name`, such as `plant.units`.

    The staging tables contain `processing_ts` and the family's columns under their CSV header names.
    They do not track source files, so rows with the same timestamp count as one load. They are
    never modified.
    """
    target = DatabaseTable(database, target_name)
    if not target.exists():
        raise LookupError(f"There is no table {target_name}")
    staged_df = DatabaseStaging(database, header_names=True).read_tables(
        family, {name: name for name in tables}
    )
    promote(staged_df, target, transform or STANDARD_SHAPES[family], clock)
    return target


def promote_by_month(
    source_df: DataFrame,
    target: Target,
    transform: Transform,
    checkpoint_path: Location,
    *,
    after_merge: Callable[[datetime], None] | None = None,
) -> list[datetime]:
    """Promote one calendar month of `processing_ts` at a time, and return the months merged.

    Each month's run timestamp is the start of the next month. Completed months are recorded under
    `checkpoint_path` and skipped on later runs. A month that was merged but not checkpointed is
    merged again, which is idempotent. If a checkpointed month has gained rows, it and all later
    months are reprocessed. `after_merge` is called with each month between its merge and checkpoint.
    """
    commit_log = CommitLog(source_df.sparkSession, checkpoint_path)
    last_commit = commit_log.latest()
    with_month_df = with_columns(
        source_df, _month="year(processing_ts) * 12 + month(processing_ts) - 1"
    )
    month_counts = sorted(
        map(list, aggregate_by(with_month_df, ["_month"], rows="count(1)").collect())
    )
    num_completed = len(
        list(
            takewhile(
                bool, map(eq, month_counts, last_commit.state.get("finished", []))
            )
        )
    )
    pending_months = [month for month, _ in month_counts[num_completed:]]

    with Scratch(source_df.sparkSession) as scratch:
        if len(pending_months) > _RESCANNED_MONTHS:
            # Spark does not push timestamp_ntz filters down to Parquet, so each month would need a full scan.
            with_month_df = scratch.store(
                with_month_df.where(f"_month >= {pending_months[0]}"),
                partition_by="_month",
            ).rows
        for position, month in enumerate(pending_months, start=num_completed + 1):
            promote(
                with_month_df.where(f"_month = {month}").drop("_month"),
                target,
                transform,
                _month_start(month + 1),
            )
            if after_merge:
                after_merge(_month_start(month))
            last_commit = commit_log.commit(
                {"finished": month_counts[:position]}, after=last_commit
            )
    return list(map(_month_start, pending_months))


def _month_start(month: int) -> datetime:
    return datetime(month // 12, month % 12 + 1, 1)


def promote_strictly(
    source_df: DataFrame,
    target: Target,
    shape: Shape,
    conflicts_path: Location,
    clock: datetime | None = None,
) -> DataFrame:
    """Promote only the staging tables with no duplicate ids, as a database MERGE would.

    Before merging, duplicate ids are written to a new directory at `conflicts_path`. They are
    returned with their counts of rows, loads and distinct readings, and a flag for whether they
    were already in `target`. The target table must exist.
    """
    spark = source_df.sparkSession
    duplicates_df = aggregate_by(
        shape.readings(source_df, carry=["staging_table"]),
        ["staging_table", "id"],
        staged_rows="count(1)",
        loads="count(DISTINCT struct(source_file, processing_ts))",
        readings=f"count(DISTINCT struct({quoted_list(shape.values)}))",
    ).where("staged_rows > 1")
    stored_ids_df = target.read().selectExpr("id", "true AS is_stored")
    conflicts_df = with_columns(
        duplicates_df.join(stored_ids_df, "id", "left"),
        is_stored="is_stored IS NOT NULL",
    )
    conflicts_df = conflicts_df.select(*duplicates_df.columns, "is_stored")
    conflicts_df.write.parquet(str(conflicts_path))
    saved_conflicts_df = spark.read.schema(conflicts_df.schema).parquet(
        escape_glob(conflicts_path)
    )

    with Scratch(spark) as scratch:
        rejected_tables = scratch.store(
            saved_conflicts_df.select("staging_table").distinct()
        )
        promote(
            join_lookup(source_df, rejected_tables, ["staging_table"], "left_anti"),
            target,
            shape,
            clock,
        )
    return saved_conflicts_df
