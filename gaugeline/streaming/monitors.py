"""Streaming aggregates maintained in keyed tables. Late rows are always included."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.families import CODE, Family
from gaugeline.functions.sql import with_columns, literal, quoted_list, aggregate_by
from gaugeline.functions.values import is_complete, is_well_formed, row_mean
from gaugeline.operators.shape import CHILD_UNIT_COLUMNS
from gaugeline.operators.stack import FamilyDataFrames, union_families
from gaugeline.operators.upsert import MergeExpression, Updates
from gaugeline.session import create_empty_df
from gaugeline.storage.paths import Location
from gaugeline.storage.tables import KeyedTable
from gaugeline.streaming.run import start


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate whose only state is its table: `per_batch` aggregates each batch of `rows`, and `updates` merges it.

    The merge must be idempotent, as with a minimum or maximum.
    """

    rows: DataFrame
    per_batch: Callable[[DataFrame], DataFrame]
    updates: Updates


def hourly_measures(feed_df: DataFrame, family: Family) -> DataFrame:
    """Aggregate a feed by code and arrival hour. Malformed codes are grouped as `invalid`."""
    readings_df = feed_df.selectExpr(
        f"IF({is_well_formed(CODE)}, {CODE}, 'invalid') AS code_group",
        # Unlike date_trunc, this doesn't convert through the session time zone.
        "CAST(to_date(arrived_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(arrived_at)) AS hour_start",
        f"IF({is_complete(family.columns)}, {row_mean(family.measures)}, NULL) AS reading",
    )
    return aggregate_by(
        readings_df,
        ["code_group", "hour_start"],
        rows_read="count(1)",
        incomplete_rows="count_if(reading IS NULL)",
        mean_reading="avg(reading)",
        max_reading="max(reading)",
    )


def hourly_table(spark: SparkSession, location: Location) -> KeyedTable:
    """Return a table for `hourly_measures`, partitioned by week so that a batch rewrites only the affected weeks."""
    return KeyedTable(
        spark,
        location,
        ["code_group", "hour_start"],
        partition_by="trunc(to_date(hour_start), 'week')",
    )


def unit_completion(staged_dfs: FamilyDataFrames) -> DataFrame | IncrementalAggregate:
    """Compute when each unit was first staged in each family, and when it had been staged in all of them.

    For streaming input, return an `IncrementalAggregate` for `upsert_summary_stream`, which avoids
    duplicating every unit in a state store.
    """

    def select_unit_events(family: Family, df: DataFrame) -> DataFrame:
        unit_id_expr = (
            "unit_id"
            if "unit_id" in family.columns
            else f"concat({quoted_list(CHILD_UNIT_COLUMNS)})"
        )
        return df.selectExpr(f"{unit_id_expr} AS unit_id", "processing_ts").where(
            "unit_id IS NOT NULL"
        )

    first_seen_exprs = {
        f"{family.name.lower()}_first_at": f"min(IF(family = {literal(family.name)}, processing_ts, NULL))"
        for family in staged_dfs
    }

    def build_completed_at_expr(timestamps: Collection[str]) -> str:
        return f"IF({' OR '.join(f'{ts} IS NULL' for ts in timestamps)}, NULL, array_max(array({', '.join(timestamps)})))"

    def aggregate_per_unit(df: DataFrame) -> DataFrame:
        return with_columns(
            aggregate_by(df, ["unit_id"], **first_seen_exprs),
            completed_at=build_completed_at_expr(first_seen_exprs),
        )

    events_df = union_families(staged_dfs, select_unit_events)
    if not events_df.isStreaming:
        return aggregate_per_unit(events_df)
    earliest_exprs = {
        column: f"least(stored.{column}, incoming.{column})"
        for column in first_seen_exprs
    }
    merge_exprs = earliest_exprs | {
        "completed_at": build_completed_at_expr(earliest_exprs.values())
    }
    return IncrementalAggregate(
        events_df,
        aggregate_per_unit,
        {column: MergeExpression(expr) for column, expr in merge_exprs.items()},
    )


def completion_table(spark: SparkSession, location: Location) -> KeyedTable:
    return KeyedTable(spark, location, ["unit_id"])


def upsert_summary_stream(
    summary: DataFrame | IncrementalAggregate,
    table: KeyedTable,
    checkpoint_dir: Location,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregate or `IncrementalAggregate` into `table` after each batch.

    A streaming aggregate emits full totals rather than increments, so replaying a batch is idempotent.
    """
    if isinstance(summary, DataFrame):
        summary = IncrementalAggregate(
            summary,
            lambda totals_df: totals_df,
            [name for name in summary.columns if name not in table.key],
        )
    if not table.exists():
        table.create(
            create_empty_df(table.spark, summary.per_batch(summary.rows).schema)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(summary.per_batch(batch_df), summary.updates)

    writer = summary.rows.writeStream.outputMode("update").foreachBatch(merge_batch)
    return start(table.spark, writer, checkpoint_dir, every, state_partitions)
