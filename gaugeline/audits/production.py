"""Production table audits and merge previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeline.families import CODE, STAGED_ORDER, Family
from gaugeline.functions.sql import (
    with_columns,
    literal,
    quoted,
    quoted_list,
    aggregate_by,
    union_all,
)
from gaugeline.functions.values import packed_key
from gaugeline.operators.shape import EF_SHAPE, STANDARD_SHAPES, Shape, Transform
from gaugeline.operators.stack import FamilyDataFrames, union_families
from gaugeline.operators.upsert import latest


def merge_counts(
    candidates: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count per production code the ids that a merge inserted, matched and kept, and its `rows_after`."""
    candidates, before = (
        with_columns(df, id=packed_key("id")) for df in (candidates, before)
    )
    staged_ids = with_columns(candidates.select("id").distinct(), is_staged="true")
    existing = before.join(staged_ids, "id", "left").selectExpr(
        CODE, "is_staged IS NOT NULL AS was_matched"
    )
    return aggregate_by(
        union_all([existing, after.selectExpr(CODE, "true AS is_stored")]),
        [CODE],
        inserted="count(is_stored) - count(was_matched)",
        matched="count_if(was_matched)",
        kept="count_if(NOT was_matched)",
        rows_after="count(is_stored)",
    )


def changed_values(
    staged: DataFrame, production: DataFrame, transform: Transform
) -> DataFrame:
    """List every value that a merge would insert or update, with its source file."""
    candidates = transform(staged)
    incoming = latest(candidates.rows, ["id"]).alias("incoming")
    stored = production.selectExpr("*", "true AS is_stored").alias("stored")
    stack_args = ", ".join(
        f"{literal(column)}, stored.{quoted(column)}, incoming.{quoted(column)}"
        for column in candidates.updates
    )
    unpivoted = incoming.join(stored, "id", "left").selectExpr(
        "id",
        "IF(is_stored, 'update', 'insert') AS change_type",
        "incoming.source_file",
        f"stack({len(candidates.updates)}, {stack_args}) AS (measure, old_value, new_value)",
    )
    changes = unpivoted.where("old_value IS DISTINCT FROM new_value")
    return changes.select(
        "id", "measure", "change_type", "old_value", "new_value", "source_file"
    )


def nulled_values(
    staged: DataFrame, production: DataFrame, shape: Shape = EF_SHAPE
) -> DataFrame:
    """List the stored values that a merge would overwrite with null.

    `recoverable_value` is the latest non-null staged value.
    """
    sort_key = f"struct({quoted_list(STAGED_ORDER)})"
    last_non_null = {
        f"last_{column}": f"max_by({quoted(column)}, {sort_key}) FILTER (WHERE {quoted(column)} IS NOT NULL)"
        for column in shape.values
    }
    latest_record = f"max(struct({quoted_list([*STAGED_ORDER, *shape.values])}))"
    latest_by_id = aggregate_by(
        shape.readings(staged), ["id"], winner=latest_record, **last_non_null
    )
    stack_args = ", ".join(
        f"{literal(column)}, {quoted(column)}, winner.{quoted(column)}, {quoted(f'last_{column}')}"
        for column in shape.values
    )
    unpivoted = latest_by_id.join(production, "id").selectExpr(
        "id",
        "winner.source_file",
        "winner.processing_ts",
        f"stack({len(shape.values)}, {stack_args}) AS (column_name, stored_value, new_value, recoverable_value)",
    )
    return unpivoted.where("stored_value IS NOT NULL AND new_value IS NULL").select(
        "id",
        "column_name",
        "stored_value",
        "source_file",
        "processing_ts",
        "recoverable_value",
    )


def id_reproducibility(
    production: FamilyDataFrames, shapes: Mapping[Family, Shape] = STANDARD_SHAPES
) -> DataFrame:
    """Count the rows per production code whose id can be recomputed from the stored key columns.

    Mismatches are `possibly_cut` if an identifier is at its maximum width, and `unexplained` otherwise.
    """

    def check_ids(family: Family, df: DataFrame) -> DataFrame:
        shape = shapes[family]
        width_checks = (
            f"length({quoted(name)}) >= {width}"
            for name, width in shape.key.items()
            if name != CODE
        )
        return df.selectExpr(
            CODE,
            f"id = {shape.id} AS fits",
            f"coalesce({' OR '.join([*width_checks, 'false'])}, false) AS is_full",
        )

    return aggregate_by(
        union_families(production, check_ids),
        ["family", CODE],
        stored_rows="count(1)",
        reproducible="count_if(fits)",
        possibly_cut="count_if(NOT fits AND is_full)",
        unexplained="count_if(NOT fits AND NOT is_full)",
    )
