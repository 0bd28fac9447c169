"""Estimate systematic operator offsets, separating them from true differences between units."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.families import CODE
from gaugeline.functions.sql import with_columns, quoted, aggregate_by, union_all
from gaugeline.functions.values import is_complete
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.shape import CHILD_UNIT_COLUMNS
from gaugeline.storage.scratch import Scratch, MaterializedRows

MAX_VECTOR_OPERATORS = 2_000

_UNIT_KEYS = (CODE, *CHILD_UNIT_COLUMNS)
_TOLERANCE = 1e-9


def estimate_offsets(
    staged_df: DataFrame,
    measure: str = "column_a_stage_a",
    iterations: int = 10,
    few_operators: int = MAX_VECTOR_OPERATORS,
) -> DataFrame:
    """Fit `reading = unit level + operator offset` to AB rows by alternating least squares.

    Returns `operator`, `readings`, `units` and `offset`. Offsets start at 0. Each iteration sets
    every unit's level to its mean of `reading - offset`, then every operator's offset to their mean
    of `reading - level`. Only a count and a sum per unit and operator are needed.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    scratch = Scratch(staged_df.sparkSession)
    complete_df = staged_df.where(is_complete([*_UNIT_KEYS, "operator", measure]))
    cells = aggregate_by(
        complete_df,
        [*_UNIT_KEYS, "operator"],
        n="count(1)",
        total=f"sum({quoted(measure)})",
    )
    operators = scratch.store(
        with_columns(complete_df.select("operator").distinct(), offset="0D")
    )
    fit = _fit_with_vector if operators.count <= few_operators else _fit_with_joins
    return with_columns(
        fit(cells, operators, iterations, scratch),
        offset=f"IF(abs(offset) < {_TOLERANCE}, 0, offset)",
    )


def _fit_with_vector(
    cells: DataFrame, operators: MaterializedRows, iterations: int, scratch: Scratch
) -> DataFrame:
    """Fit with the offsets held in a small driver-side vector, so each iteration is a single scan.

    A unit's `crew` column holds each operator's share of its readings. Units with the same `crew`
    contribute to the means in the same way, so they are pre-aggregated into the first operator's
    row. An operator's new offset is the sum of their residuals from the unit means, plus their
    share of each crew's weighted offsets, divided by their number of readings.
    """
    operator_names = [name for (name,) in operators.rows.select("operator").collect()]
    operator_index = pa.table(
        {
            "operator": pa.array(operator_names, pa.string()),
            "slot": pa.array(range(len(operator_names)), pa.int32()),
        }
    )
    operator_index = cells.sparkSession.createDataFrame(operator_index).hint(
        "broadcast"
    )
    units_df = aggregate_by(
        cells.join(operator_index, "operator"),
        _UNIT_KEYS,
        members="sort_array(collect_list(struct(slot, n, total)))",
        size="sum(n)",
        mean="sum(total) / sum(n)",
    )
    shares_df = with_columns(
        units_df, crew="transform(members, m -> struct(m.slot, m.n / size AS share))"
    )
    unit_operators_df = shares_df.selectExpr(
        "size",
        "mean",
        "inline(transform(members, (m, at) -> struct(m.slot, m.n, m.total, IF(at = 0, crew, NULL) AS crew)))",
    )
    # The residual of a single-operator unit is zero by definition; force it to avoid floating-point error.
    residual_expr = "sum(IF(n < size, total - n * mean, 0))"
    sums_df = aggregate_by(
        unit_operators_df,
        ["crew", "slot"],
        size="sum(size)",
        units="count(1)",
        n="sum(n)",
        excess=residual_expr,
    )
    sums_df = scratch.store(sums_df).rows

    def update_offsets(offsets: Sequence[float]) -> DataFrame:
        offsets_expr = f"CAST(array({', '.join(f'{offset!r}D' for offset in offsets)}) AS ARRAY<DOUBLE>)"
        weighted_df = with_columns(
            sums_df,
            carried=f"size * aggregate(crew, 0D, (so_far, m) -> so_far + m.share * {offsets_expr}[m.slot])",
        )
        contributions_df = weighted_df.selectExpr("carried", "inline(crew)").selectExpr(
            "slot", "share * carried AS excess"
        )
        return aggregate_by(
            union_all(
                [sums_df.select("slot", "n", "units", "excess"), contributions_df]
            ),
            ["slot"],
            readings="sum(n)",
            units="sum(units)",
            offset="sum(excess) / sum(n)",
        )

    offsets_df = update_offsets([0.0] * len(operator_names))
    for _ in range(iterations - 1):
        offsets_df = update_offsets(
            [
                offset
                for _, offset in sorted(offsets_df.select("slot", "offset").collect())
            ]
        )
    return offsets_df.join(operator_index, "slot").select(
        "operator", "readings", "units", "offset"
    )


def _fit_with_joins(
    cells: DataFrame, operators: MaterializedRows, iterations: int, scratch: Scratch
) -> DataFrame:
    """Fit with levels and offsets held in DataFrames, which scales to any number of operators."""
    cells = scratch.store(cells).rows
    for _ in range(iterations):
        joined_df = join_lookup(cells, operators, ["operator"])
        levels_df = aggregate_by(
            joined_df,
            _UNIT_KEYS,
            level="sum(total - n * offset) / sum(n)",
            is_shared="count(1) > 1",
        )
        offsets_df = aggregate_by(
            join_lookup(cells, scratch.store(levels_df), _UNIT_KEYS),
            ["operator"],
            readings="sum(n)",
            units="count(1)",
            offset="IF(any(is_shared), sum(total - n * level) / sum(n), 0)",
        )
        operators = scratch.store(offsets_df)
    return operators.rows
