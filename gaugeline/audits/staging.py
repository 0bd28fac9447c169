"""Staging audits: data lost or conflated by routing, key generation, truncation and pivoting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeline.families import CODE, Family
from gaugeline.functions.sql import (
    with_columns,
    literal,
    literal_list,
    quoted,
    aggregate_by,
)
from gaugeline.functions.values import (
    ascii_lower,
    concat_columns,
    row_mean,
    staging_table_name,
)
from gaugeline.operators.shape import EF_SHAPE, STANDARD_SHAPES, Shape
from gaugeline.operators.stack import FamilyDataFrames, union_families
from gaugeline.operators.upsert import latest

_LOAD_KEYS = ("processing_ts", "source_file")


def label_coverage(staged: DataFrame, shape: Shape = EF_SHAPE) -> DataFrame:
    """Summarize readings by production code and label.

    `meant_label` is the pivot label that matches when ASCII case and surrounding spaces are ignored.
    """
    label_stats = aggregate_by(
        with_columns(staged, label=quoted(shape.pivot.label)).where(
            "label IS NOT NULL"
        ),
        [CODE, "label"],
        staged_rows="count(1)",
        units=f"count(DISTINCT {concat_columns(shape.unit_parts)})",
        mean_reading=f"avg({row_mean(shape.measures)})",
    )
    when_clauses = " ".join(
        f"WHEN {ascii_lower(literal(label))} THEN {literal(label)}"
        for label in shape.pivot.columns
    )
    return with_columns(
        label_stats,
        is_pivoted=f"label IN ({literal_list(shape.pivot.columns)})",
        meant_label=f"CASE {ascii_lower('trim(label)')} {when_clauses} END",
    )


def key_collisions(
    staged: FamilyDataFrames, shapes: Mapping[Family, Shape] = STANDARD_SHAPES
) -> DataFrame:
    """Find ids shared by multiple business keys, in families that have a `parent_id`."""

    def count_by_business_key(family: Family, df: DataFrame) -> DataFrame:
        key_counts = aggregate_by(df, list(shapes[family].key), rows="count(1)")
        return key_counts.selectExpr(f"{shapes[family].id} AS id", "parent_id", "rows")

    id_stats = aggregate_by(
        union_families(staged, count_by_business_key),
        ["family", "id"],
        business_keys="count(1)",
        staged_rows="sum(rows)",
        least_parent_id="min(parent_id)",
        greatest_parent_id="max(parent_id)",
    )
    return id_stats.where("business_keys > 1")


def truncated_values(
    staged: FamilyDataFrames, shapes: Mapping[Family, Shape] = STANDARD_SHAPES
) -> DataFrame:
    """Find the values that promotion truncates, and count the distinct values that map to each result."""

    def unpivot_with_widths(family: Family, df: DataFrame) -> DataFrame:
        widths = shapes[family].widths
        stack_args = ", ".join(
            f"{literal(name)}, {width}, {quoted(name)}"
            for name, width in widths.items()
        )
        return df.selectExpr(
            f"stack({len(widths)}, {stack_args}) AS (column_name, width, value)"
        )

    full_width = union_families(staged, unpivot_with_widths).where(
        "length(value) >= width"
    )
    value_counts = aggregate_by(
        full_width, ["family", "column_name", "width", "value"], rows="count(1)"
    )
    truncation_stats = aggregate_by(
        with_columns(value_counts, cut_value="substring(value, 1, width)"),
        ["family", "column_name", "cut_value"],
        long_rows="sum(IF(length(value) > width, rows, 0))",
        distinct_values="count(1)",
        max_length="max(length(value))",
    )
    return truncation_stats.where("long_rows > 0")


def misrouted_codes(staged: FamilyDataFrames) -> DataFrame:
    """Find production codes staged in another code's table or with another family's schema."""
    flagged = with_columns(
        union_families(staged),
        wrong_table=f"staging_table != {staging_table_name(CODE)}",
        wrong_family=f"substring({CODE}, 1, 2) != family",
    )
    return aggregate_by(
        flagged.where("wrong_table OR wrong_family"),
        ["family", "staging_table", CODE, "wrong_table", "wrong_family"],
        staged_rows="count(1)",
        files="count(DISTINCT source_file)",
        last_loaded_at="max(processing_ts)",
    )


def load_contributions(staged: DataFrame, shape: Shape) -> DataFrame:
    """Count the ids in each load, and those for which it is the latest load."""
    keyed = with_columns(staged, key=concat_columns(list(shape.key), shape.separator))
    key_load_counts = aggregate_by(keyed, ["key", *_LOAD_KEYS], rows="count(1)")
    all_versions = with_columns(key_load_counts, held="1", won="0")
    latest_versions = with_columns(
        latest(key_load_counts, ["key"], _LOAD_KEYS), rows="0L", held="0", won="1"
    )
    return aggregate_by(
        all_versions.unionByName(latest_versions),
        ["source_file", "processing_ts"],
        staged_rows="sum(rows)",
        ids="sum(held)",
        winning_ids="sum(won)",
        is_superseded="sum(won) = 0",
    )
