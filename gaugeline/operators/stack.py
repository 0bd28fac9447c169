"""Build long-format tables by unioning families or unpivoting one family's measures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeline.families import Family
from gaugeline.functions.sql import literal, quoted, union_all

FamilyDataFrames = Mapping[Family, DataFrame]


def union_families(
    family_dfs: FamilyDataFrames,
    transform: Callable[[Family, DataFrame], DataFrame] = lambda family, df: df,
) -> DataFrame:
    """Apply `transform` to each family's DataFrame and union the results, with `family` as the first column."""
    return union_all(
        transform(family, df).selectExpr(f"{literal(family.name)} AS family", "*")
        for family, df in family_dfs.items()
    )


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per non-null measure, with the `id_columns`, `measure` and `reading`."""
    stack_args = ", ".join(
        f"{literal(measure)}, {quoted(measure)}" for measure in measures
    )
    unpivoted_df = df.selectExpr(
        *map(quoted, id_columns),
        f"stack({len(measures)}, {stack_args}) AS (measure, reading)",
    )
    return unpivoted_df.where("reading IS NOT NULL")
