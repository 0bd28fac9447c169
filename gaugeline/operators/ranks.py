"""Exact order statistics of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, literal, quoted, aggregate_by
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch, MaterializedRows

MAX_SORT_VALUES = 100_000

_NUM_BUCKETS = 16_384


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    ranks: Mapping[str, str],
    aggregates: Mapping[str, str] | None = None,
    max_sort_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Return each group's exact values at the given ranks, plus any additional `aggregates`.

    `ranks` maps output columns to 1-based rank expressions over the group size `n`. `column` must
    contain finite doubles, and neither it nor the `by` columns may contain nulls.

    Spark's `percentile` collects a whole group into one buffer. This instead searches for each rank in a
    value interval, starting from the group's full range. While an interval has more than `max_sort_values`
    values, a histogram narrows it to one bucket, and only then are its values collected and sorted.
    `df` is scanned twice for small groups, and about five times for a trillion values.
    """
    aggregates = aggregates or {}
    scratch = Scratch(df.sparkSession)
    value_col = quoted(column)
    values_df = df.selectExpr(*map(quoted, by), f"{value_col} AS value")
    is_oversized = f"(low < high AND n > {max_sort_values})"

    def materialize_intervals(intervals: DataFrame) -> MaterializedRows:
        numbered_df = with_columns(
            intervals, interval_no="monotonically_increasing_id()"
        )
        return scratch.store(numbered_df, crowded=f"count_if({is_oversized})")

    def get_interval_values(intervals: MaterializedRows, condition: str) -> DataFrame:
        filtered_intervals = replace(intervals, rows=intervals.rows.where(condition))
        return join_lookup(values_df, filtered_intervals, by).where(
            "value BETWEEN low AND high"
        )

    group_stats = aggregate_by(
        df,
        by,
        n="count(1)",
        low=f"min({value_col})",
        high=f"max({value_col})",
        **aggregates,
    )
    target_ranks = ", ".join(
        f"struct({literal(name)} AS name, bigint({rank}) AS rank)"
        for name, rank in ranks.items()
    )
    intervals = materialize_intervals(
        with_columns(group_stats, wanted=f"array({target_ranks})")
    )
    while intervals.measured["crowded"]:
        refined_df = _refine_intervals(
            intervals.rows, get_interval_values(intervals, is_oversized)
        )
        intervals = materialize_intervals(
            intervals.rows.where(f"NOT {is_oversized}").unionByName(refined_df)
        )

    sorted_df = aggregate_by(
        get_interval_values(intervals, "low < high"),
        ["interval_no"],
        sorted="sort_array(collect_list(value))",
    )
    rank_values = with_columns(
        intervals.rows.join(sorted_df.hint("merge"), "interval_no", "left"),
        found="map_from_entries(transform(wanted, w -> struct(w.name, IF(low < high, sorted[w.rank - 1], low))))",
    )
    return aggregate_by(
        rank_values,
        by,
        **{name: f"max({quoted(name)})" for name in aggregates},
        **{name: f"max(found[{literal(name)}])" for name in ranks},
    )


def _refine_intervals(intervals: DataFrame, values_df: DataFrame) -> DataFrame:
    """Split the intervals in `values_df` into histogram buckets, keeping those that contain a target rank."""
    # Halve before subtracting to avoid overflow on very wide intervals. The width of a very narrow interval
    # can then underflow to zero, in which case each of its few distinct values becomes its own bucket.
    bucket_expr = f"coalesce(floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {_NUM_BUCKETS}), value)"
    histogram = aggregate_by(
        with_columns(values_df, bucket=bucket_expr),
        ["interval_no", "bucket"],
        n="count(1)",
        low="min(value)",
        high="max(value)",
    )
    buckets = with_columns(
        histogram, before="sum(n) OVER (PARTITION BY interval_no ORDER BY bucket) - n"
    )
    relative_ranks = "transform(wanted, w -> struct(w.name, w.rank - before AS rank))"
    refined_df = with_columns(
        buckets.join(intervals.drop("n", "low", "high"), "interval_no"),
        wanted=f"filter({relative_ranks}, w -> w.rank >= 1 AND w.rank <= n)",
    )
    return refined_df.where("size(wanted) > 0").drop("bucket", "before")
