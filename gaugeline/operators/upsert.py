"""Deduplicate rows by key and upsert them into a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugeline.families import STAGED_ORDER
from gaugeline.functions.sql import quoted, quoted_list, aggregate_by


class MergeExpression(NamedTuple):
    """A SQL expression over `stored.*` and `incoming.*` that computes a matched row's new value."""

    value: str


Updates = Sequence[str] | Mapping[str, str | MergeExpression]


def latest(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str] = STAGED_ORDER
) -> DataFrame:
    """Return the latest row for each key by `order`, using the remaining columns to break ties.

    Uses an aggregate rather than a window so that partial aggregation reduces a skewed key to one
    row per task before the shuffle.
    """
    tiebreak_columns = [
        column for column in df.columns if column not in (*key_columns, *order)
    ]
    latest_df = aggregate_by(
        df,
        key_columns,
        greatest=f"max(struct({quoted_list([*order, *tiebreak_columns])}))",
    )
    return latest_df.selectExpr(
        *(
            quoted(column) if column in key_columns else f"greatest.{quoted(column)}"
            for column in df.columns
        )
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    updates: Updates,
    key_columns: Sequence[str] = ("id",),
) -> DataFrame:
    """Return `target_df` with `source_df` merged in. Keys must be unique on both sides.

    Matched rows take the source values for the `updates` columns, including nulls, and keep their
    other values. New keys are inserted, and nothing is deleted. A column missing from one side is
    null in rows that take their value from that side.

    If `updates` is a mapping, it maps each column to either an update condition over `stored.*` and
    `incoming.*`, or a `MergeExpression` that computes the new value.
    """
    update_rules = (
        dict(updates)
        if isinstance(updates, Mapping)
        else dict.fromkeys(updates, "true")
    )
    if missing_columns := [
        column for column in update_rules if column not in source_df.columns
    ]:
        raise ValueError(f"The source has no columns {missing_columns} to update from")

    def build_merge_expr(column: str) -> str:
        quoted_name = quoted(column)
        if column in key_columns:
            return quoted_name
        rule = update_rules.get(column, "false")
        new_value = f"incoming.{quoted_name}" if column in source_df.columns else "NULL"
        if isinstance(rule, MergeExpression):
            rule, new_value = "true", f"IF(stored._present, {rule.value}, {new_value})"
        update_condition = f"incoming._present AND ({rule})"
        return f"IF(stored._present IS NULL OR {update_condition}, {new_value}, stored.{quoted_name}) AS {quoted_name}"

    new_columns = [
        column for column in source_df.columns if column not in target_df.columns
    ]
    null_exprs = (f"NULL AS {quoted(column)}" for column in new_columns)
    stored_df = target_df.selectExpr("*", *null_exprs, "true AS _present").alias(
        "stored"
    )
    incoming_df = source_df.selectExpr("*", "true AS _present").alias("incoming")
    return stored_df.join(incoming_df, list(key_columns), "full").selectExpr(
        *map(build_merge_expr, [*target_df.columns, *new_columns])
    )
