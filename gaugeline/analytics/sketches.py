"""Approximate aggregations that shuffle compact sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.families import CODE
from gaugeline.functions.sql import (
    with_columns,
    literal,
    literal_list,
    quoted,
    aggregate_by,
)
from gaugeline.functions.values import concat_columns
from gaugeline.operators.lookup import hot_key_predicate
from gaugeline.operators.shape import CHILD_UNIT_COLUMNS, EF_SHAPE, Pivot

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def distinct_units(
    staged_df: DataFrame, unit_columns: Sequence[str] = CHILD_UNIT_COLUMNS
) -> DataFrame:
    """Estimate each code's distinct unit count per month and overall (period `all`).

    The overall count merges the monthly sketches, so the rows are scanned and sketched only once.
    """
    # Hash the unit id because the sketch would otherwise skip empty strings.
    units_df = with_columns(
        staged_df,
        month="trunc(to_date(processing_ts), 'month')",
        unit=f"xxhash64({concat_columns(unit_columns)})",
    )
    monthly_df = aggregate_by(
        units_df,
        [CODE, "month"],
        rows="count(1)",
        sketch=f"hll_sketch_agg(unit, {_HLL_PRECISION})",
    )
    return aggregate_by(
        with_columns(
            monthly_df, period="explode(array(substring(string(month), 1, 7), 'all'))"
        ),
        [CODE, "period"],
        staged_rows="sum(rows)",
        approx_units="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def measure_quantiles(staged_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of each measure per code."""
    summaries_sql = ", ".join(
        f"""struct({literal(measure)} AS measure,
                   count({quoted(measure)}) AS readings,
                   percentile_approx({quoted(measure)}, array(0.01D, 0.5D, 0.99D), {_QUANTILE_ACCURACY}) AS found)"""
        for measure in measures
    )
    summaries_df = aggregate_by(staged_df, [CODE], summaries=f"array({summaries_sql})")
    quantiles_df = summaries_df.selectExpr(CODE, "inline(summaries)").where(
        "readings > 0"
    )
    return with_columns(
        quantiles_df, p01="found[0]", p50="found[1]", p99="found[2]"
    ).drop("found")


def frequent_labels(
    staged_df: DataFrame, pivot: Pivot = EF_SHAPE.pivot, support_denominator: int = 500
) -> DataFrame:
    """Find the labels that occur in at least `1 / support_denominator` of the labelled rows.

    The first pass finds at most `2 * support_denominator` candidates, with no false negatives. The
    second pass counts only those, so the long tail of free text is never shuffled.
    """
    labels_df = staged_df.selectExpr(f"{quoted(pivot.label)} AS label").where(
        "label IS NOT NULL"
    )
    is_candidate = hot_key_predicate(labels_df, ["label"], 0.5 / support_denominator)
    counts_df = aggregate_by(
        with_columns(labels_df, label=f"IF({is_candidate}, label, NULL)"),
        ["label"],
        approx_rows="count(1)",
    )
    summary_df = aggregate_by(
        counts_df,
        [],
        total="sum(approx_rows)",
        counts="collect_list(struct(label, approx_rows))",
    )
    frequent_expr = f"filter(counts, c -> c.label IS NOT NULL AND c.approx_rows * {support_denominator} >= total)"
    return with_columns(
        summary_df.selectExpr(f"inline({frequent_expr})"),
        is_pivoted=f"label IN ({literal_list(pivot.columns)})",
    )
