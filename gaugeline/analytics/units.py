"""Unit-level analytics: version history, cross-family records, parent hierarchies and file lineage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gaugeline.families import AB, CD, CODE, EF, STAGED_ORDER
from gaugeline.functions.sql import (
    with_columns,
    quoted,
    quoted_list,
    aggregate_by,
    union_all,
)
from gaugeline.functions.values import truncate, is_complete, concat_columns
from gaugeline.operators.graph import connected_components, find_roots
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.shape import (
    AB_SHAPE,
    CD_SHAPE,
    CHILD_UNIT_COLUMNS,
    EF_SHAPE,
    Shape,
)
from gaugeline.operators.stack import FamilyDataFrames
from gaugeline.operators.upsert import latest
from gaugeline.storage.scratch import Scratch

WINDOW_RUNS = 100_000


def version_history(
    staged_df: DataFrame, shape: Shape = CD_SHAPE, window_runs: int = WINDOW_RUNS
) -> DataFrame:
    """Build an SCD Type 2 history for each id, with version numbers and validity intervals.

    Each id is first deduplicated to one row per run, so the run count bounds its window partition.
    Above `window_runs` runs, the time range is split into chunks that are processed separately and
    then merged.
    """
    readings_df = latest(
        shape.readings(staged_df), ["id", "processing_ts"], ["source_file", "row_no"]
    ).selectExpr(
        "id",
        "processing_ts AS valid_from",
        f"struct({quoted_list(shape.values)}) AS reading",
    )
    runs_df = staged_df.selectExpr("processing_ts AS valid_from").distinct()
    num_chunks = -(-runs_df.count() // window_runs)
    if num_chunks <= 1:
        versions_df = _number_versions(_filter_changes(readings_df, ["id"]), ["id"])
    else:
        epoch_micros_expr = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', valid_from)"
        )
        probabilities = [i / num_chunks for i in range(1, num_chunks)]
        boundaries = runs_df.selectExpr(
            f"{epoch_micros_expr} AS moment"
        ).approxQuantile("moment", probabilities, 0.1 / num_chunks)
        chunk_expr = f"size(filter(array({', '.join(f'{boundary}D' for boundary in boundaries)}), at -> at < {epoch_micros_expr}))"
        versions_df = _number_versions_by_chunk(
            with_columns(readings_df, stretch=chunk_expr)
        )
    value_exprs = (f"reading.{quoted(column)}" for column in shape.values)
    return versions_df.selectExpr(
        "id", "version_no", *value_exprs, "valid_from", "valid_to"
    )


def _time_ordered_window(partition_keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {quoted_list(partition_keys)} ORDER BY valid_from)"


def _filter_changes(readings_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    flagged_df = with_columns(
        readings_df,
        differs=f"reading IS DISTINCT FROM lag(reading) {_time_ordered_window(partition_keys)}",
    )
    return flagged_df.where("differs").drop("differs")


def _number_versions(changes_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    window = _time_ordered_window(partition_keys)
    return with_columns(
        changes_df,
        version_no=f"bigint(row_number() {window})",
        valid_to=f"lead(valid_from) {window}",
    )


def _number_versions_by_chunk(readings_df: DataFrame) -> DataFrame:
    """Number versions within each time chunk, then reconcile them across chunk boundaries."""
    partition_keys = ["id", "stretch"]
    chunk_versions_df = (
        Scratch(readings_df.sparkSession)
        .store(
            _number_versions(
                _filter_changes(readings_df, partition_keys), partition_keys
            )
        )
        .rows
    )
    chunks_df = aggregate_by(
        chunk_versions_df,
        partition_keys,
        versions="count(1)",
        opening="min_by(struct(reading, valid_from, valid_to), version_no)",
        closing="max_by(reading, version_no)",
    )
    window_spec = "PARTITION BY id ORDER BY stretch"
    flagged_df = with_columns(
        chunks_df,
        continues=f"int(opening.reading <=> lag(closing) OVER ({window_spec}))",
    )
    adjustments_df = flagged_df.selectExpr(
        *partition_keys,
        "continues",
        f"sum(versions - continues) OVER ({window_spec}) - versions AS shift",
        f"""min(IF(continues = 1, opening.valid_to, opening.valid_from))
            OVER ({window_spec} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_change""",
    )
    versions_df = chunk_versions_df.join(adjustments_df, partition_keys).where(
        "version_no > continues"
    )
    return with_columns(
        versions_df,
        version_no="version_no + shift",
        valid_to="coalesce(valid_to, next_change)",
    )


def cross_family_records(production_dfs: FamilyDataFrames) -> DataFrame:
    """Combine each unit's results from the three production tables into one row.

    Units are matched on their id, truncated to the length stored in the CD table. A union and
    aggregation is used instead of a join to avoid fan-out when a unit has many rows in two tables.
    """
    key_expr = f"{truncate('unit_id', CD_SHAPE.key['unit_id'])} AS unit_key"
    combined_df = union_all(
        [
            production_dfs[CD].selectExpr(
                key_expr, "true AS in_cd", "column_a_stage_a AS cd_a"
            ),
            production_dfs[AB].selectExpr(
                key_expr, "true AS in_ab", "column_a_stage_a AS ab_a", "operator"
            ),
            production_dfs[EF].selectExpr(key_expr, "true AS in_ef", *EF_SHAPE.values),
        ]
    )
    return aggregate_by(
        combined_df.where("unit_key IS NOT NULL"),
        ["unit_key"],
        cd_rows="count(in_cd)",
        ab_rows="count(in_ab)",
        ef_rows="count(in_ef)",
        operators="count(DISTINCT operator)",
        cd_mean_a="avg(cd_a)",
        ab_mean_a="avg(ab_a)",
        **{f"ef_{column}": f"avg({quoted(column)})" for column in EF_SHAPE.values},
    )


def roll_up_to_parents(staged_df: DataFrame) -> DataFrame:
    """Aggregate AB staging rows by parent, using the latest measure A for each child and operator."""
    key_columns = list(AB_SHAPE.key)
    readings_df = staged_df.where(is_complete(key_columns)).selectExpr(
        *key_columns, *STAGED_ORDER, "column_a_stage_a AS a"
    )
    return aggregate_by(
        latest(readings_df, key_columns).where("a IS NOT NULL"),
        [CODE, "parent_id"],
        readings="count(1)",
        children="count(DISTINCT child_position)",
        operators="count(DISTINCT operator)",
        mean_a="avg(a)",
        min_a="min(a)",
        max_a="max(a)",
        highest_position="min(struct(-a, child_position)).child_position",
    )


def trace_ancestry(staged_dfs: Iterable[DataFrame]) -> DataFrame:
    """Traverse the parent-child hierarchy to find each child unit's root assembly.

    If rows split the same unit id into parent and position differently, the longest parent id is used.
    """
    children_df = union_all(df.select(*CHILD_UNIT_COLUMNS) for df in staged_dfs)
    nodes_df = with_columns(
        children_df.where("parent_id != '' AND child_position != ''"),
        node=concat_columns(CHILD_UNIT_COLUMNS),
    )
    edges_df = aggregate_by(
        nodes_df, ["node"], parent="substring(node, 1, max(length(parent_id)))"
    )
    roots = find_roots(edges_df, Scratch(children_df.sparkSession))
    return roots.rows.selectExpr(
        "node AS unit_id", "parent AS parent_id", "root AS root_id", "depth"
    )


def replay_groups(staged_df: DataFrame, shape: Shape = CD_SHAPE) -> DataFrame:
    """Group the files that share ids, directly or transitively.

    Each file is linked only to the minimum `source_file` of each of its ids. This yields the same
    connected components as linking all pairs, with only one edge per row.
    """
    scratch = Scratch(staged_df.sparkSession)
    file_keys_df = staged_df.selectExpr(
        f"{concat_columns(list(shape.key), shape.separator)} AS key", "source_file"
    )
    keys_df = aggregate_by(
        file_keys_df,
        ["key"],
        least_file="min(source_file)",
        greatest_file="max(source_file)",
    )
    shared_keys = scratch.store(
        keys_df.where("least_file != greatest_file").drop("greatest_file")
    )
    components_df = connected_components(
        join_lookup(file_keys_df, shared_keys, ["key"]).drop("key"), scratch
    )

    files_df = (
        file_keys_df.selectExpr("source_file AS node")
        .distinct()
        .join(components_df, "node", "left")
    )
    labelled_df = files_df.selectExpr(
        "node AS source_file", "coalesce(component, node) AS component"
    )
    component_sizes = scratch.store(
        aggregate_by(components_df, ["component"], others="count(1)")
    )
    return join_lookup(labelled_df, component_sizes, ["component"], "left").selectExpr(
        "source_file",
        "component AS group_file",
        "coalesce(others, 0) + 1 AS group_size",
    )
