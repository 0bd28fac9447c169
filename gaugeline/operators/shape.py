"""Transform staged rows for production: surrogate keys, truncation, derived columns and the label pivot."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.families import AB, CD, CODE, EF, STAGED_ORDER, Family
from gaugeline.functions.sql import with_columns, literal, quoted, aggregate_by
from gaugeline.functions.values import (
    truncate,
    concat_columns,
    row_mean,
    surrogate_key,
    unhashed_key,
)
from gaugeline.operators.derivable import DerivableColumns


@dataclass(frozen=True)
class Candidates:
    """Transformed rows that have not yet been deduplicated by production id.

    `rows` contains `id`, the remaining target columns except `updated_at`, and `STAGED_ORDER`.
    `updates` lists the columns to overwrite when the id already exists in the target.

    `unhashed` optionally holds the same rows with an `unhashed_key` as `id`, which is cheaper to shuffle.
    """

    rows: DataFrame
    updates: Sequence[str]
    unhashed: DataFrame | None = None


Transform = Callable[[DataFrame], Candidates]


@dataclass(frozen=True)
class Pivot:
    """Pivot configuration: `columns` maps each exact value of `label` to the column for its average reading."""

    label: str
    columns: Mapping[str, str]
    width: int = 255


@dataclass(frozen=True)
class Shape:
    """The standard, declarative `Transform`.

    `key` maps each natural key column to its maximum stored length; the id is computed before
    truncation. Any `unit_parts` are concatenated into an untruncated `unit_id`. The `measures` are
    stored unchanged or, with a `pivot`, averaged per row and then per label.

    Without a `separator`, ids can collide: parent K7 at position 12 and parent K71 at position 2
    get the same id.
    """

    key: Mapping[str, int]
    measures: Sequence[str]
    unit_parts: Sequence[str] = ()
    pivot: Pivot | None = None
    separator: str = ""

    @property
    def id(self) -> str:
        return surrogate_key(list(self.key), self.separator)

    @property
    def identity(self) -> dict[str, str]:
        """SQL expressions for the columns that identify a production row's unit, by column name."""
        column_exprs = {"id": self.id}
        for column, width in self.key.items():
            column_exprs[column] = truncate(column, width)
            if self.unit_parts and column == self.unit_parts[-1]:
                column_exprs["unit_id"] = concat_columns(self.unit_parts)
        return column_exprs

    @property
    def derivable(self) -> DerivableColumns:
        """The production columns that can be recomputed from the key columns, unless those were truncated or edited."""
        derived_exprs = {
            column: expr
            for column, expr in self.identity.items()
            if column not in self.key
        }
        return DerivableColumns((*self.key, *self.unit_parts), derived_exprs)

    @property
    def widths(self) -> dict[str, int]:
        return {
            **self.key,
            **({self.pivot.label: self.pivot.width} if self.pivot else {}),
        }

    @property
    def values(self) -> tuple[str, ...]:
        """The production columns that hold readings."""
        return tuple(self.pivot.columns.values() if self.pivot else self.measures)

    @property
    def schema(self) -> str:
        """Schema of the production table."""
        column_defs = [f"{quoted(column)} string" for column in self.identity]
        column_defs += [f"{quoted(column)} double" for column in self.values]
        return ", ".join([*column_defs, "updated_at timestamp_ntz"])

    def project(
        self, staged_df: DataFrame, carry: Sequence[str] = (), hashed: bool = True
    ) -> DataFrame:
        """Add the id to each staged row, truncate string columns and cast measures to double."""
        column_exprs = self.identity | {
            column: truncate(column, width) for column, width in self.widths.items()
        }
        column_exprs |= {
            column: f"CAST({quoted(column)} AS DOUBLE)" for column in self.measures
        }
        if not hashed:
            column_exprs["id"] = unhashed_key(list(self.key), self.separator)
        if self.pivot:
            column_exprs["row_mean"] = row_mean(self.measures)
        select_exprs = (
            f"{expr} AS {quoted(column)}" for column, expr in column_exprs.items()
        )
        return staged_df.selectExpr(*select_exprs, *STAGED_ORDER, *carry)

    def readings(
        self, staged_df: DataFrame, carry: Sequence[str] = (), hashed: bool = True
    ) -> DataFrame:
        """Project the staged rows and apply the pivot, if configured.

        The pivot returns one row per unit and load, with the load's highest `row_no`, so averages
        never span files. A unit with no matching labels still gets a row, with null readings.
        """
        projected_df = self.project(staged_df, carry, hashed)
        if not self.pivot:
            return projected_df
        avg_exprs = {
            column: f"avg(IF(pivot_label = {literal(label)}, row_mean, NULL))"
            for label, column in self.pivot.columns.items()
        }
        return aggregate_by(
            with_columns(projected_df, pivot_label=quoted(self.pivot.label)),
            [*self.identity, "source_file", "processing_ts", *carry],
            **avg_exprs,
            row_no="max(row_no)",
        )

    def __call__(self, staged_df: DataFrame) -> Candidates:
        return Candidates(
            self.readings(staged_df),
            self.values,
            self.readings(staged_df, hashed=False),
        )


# Maximum lengths of the production columns, and the labels that are pivoted into columns.
CHILD_UNIT_COLUMNS = ("parent_id", "child_position")
CD_SHAPE = Shape(key={CODE: 5, "unit_id": 25}, measures=CD.measures)
AB_SHAPE = Shape(
    key={CODE: 5, "parent_id": 25, "child_position": 5, "operator": 255},
    measures=("column_a_stage_a",),
    unit_parts=CHILD_UNIT_COLUMNS,
)
EF_SHAPE = Shape(
    key={CODE: 5, "parent_id": 25, "child_position": 5},
    measures=EF.measures,
    unit_parts=CHILD_UNIT_COLUMNS,
    pivot=Pivot(
        "comment",
        {"Comment": "comment", "test": "test", "This is not Real": "this_is_not_real"},
    ),
)
STANDARD_SHAPES: Mapping[Family, Shape] = {AB: AB_SHAPE, CD: CD_SHAPE, EF: EF_SHAPE}
