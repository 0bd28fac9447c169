"""Remove the duplicates that reruns and retries leave in append-only staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.families import Family
from gaugeline.functions.sql import with_columns, quoted, aggregate_by
from gaugeline.session import num_tasks_for_rows
from gaugeline.storage.staging import StagingArea

_COMPACTION_COLUMNS = ("first_processing_ts", "copies")


def deduplicate_staged_rows(
    staged_df: DataFrame, keep_weights: bool = False, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate rows on all columns except `processing_ts`, keeping the latest timestamp.

    `first_processing_ts` and `copies` track the earliest timestamp and original row count across
    compactions.

    Duplicates within a load affect averages. For a family promoted through a pivot, set
    `keep_weights` to retain the latest load's exact duplicates, with `copies` set to 0.

    Duplicates are rare, so map-side aggregation would hold all rows in memory for little benefit.
    Set `num_partitions` to repartition the rows before aggregating.
    """
    previous_exprs = {
        column: column if column in staged_df.columns else "NULL"
        for column in _COMPACTION_COLUMNS
    }
    dedup_columns = [
        column
        for column in staged_df.columns
        if column not in ("processing_ts", *_COMPACTION_COLUMNS)
    ]
    # Grouping normalises floating-point keys, so partitioning by them too would cause a second shuffle.
    partition_columns = [
        quoted(column)
        for column, dtype in staged_df.dtypes
        if column in dedup_columns and dtype not in ("double", "float")
    ]
    df = with_columns(
        (
            staged_df.repartition(num_partitions, *partition_columns)
            if num_partitions
            else staged_df
        ),
        first_processing_ts=f"coalesce({previous_exprs['first_processing_ts']}, processing_ts)",
        copies=f"coalesce({previous_exprs['copies']}, 1L)",
    )
    history_aggs = {
        "first_processing_ts": "min(first_processing_ts)",
        "copies": "sum(copies)",
    }
    if not keep_weights:
        return aggregate_by(
            df, dedup_columns, processing_ts="max(processing_ts)", **history_aggs
        )

    per_load_df = aggregate_by(
        df, [*dedup_columns, "processing_ts"], weight="count(1)", **history_aggs
    )
    latest_df = aggregate_by(
        per_load_df,
        dedup_columns,
        weight="max_by(weight, processing_ts)",
        processing_ts="max(processing_ts)",
        **history_aggs,
    )
    exploded_df = with_columns(latest_df, repeat_no="explode(sequence(1L, weight))")
    return with_columns(exploded_df, copies="IF(repeat_no = 1, copies, 0)").drop(
        "weight", "repeat_no"
    )


def compact_staging(
    staging: StagingArea, family: Family, keep_weights: bool = False
) -> None:
    """Rewrite a family's staged rows with `deduplicate_staged_rows`. An interrupted run loses no data."""
    spark = staging.spark
    staging.rewrite(
        family,
        lambda df: deduplicate_staged_rows(
            df, keep_weights, num_tasks_for_rows(spark, df.count())
        ),
    )
