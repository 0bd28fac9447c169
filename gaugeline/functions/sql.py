"""Helpers for quoting identifiers and literals, and for applying SQL expressions to DataFrames."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def quoted_list(columns: Iterable[str]) -> str:
    return ", ".join(map(quoted, columns))


def literal(value: str | int | datetime) -> str:
    """Format a string, an integer (`bigint`) or a naive datetime (`timestamp_ntz`) as a SQL literal."""
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    # Escape the brace to prevent Spark's `${name}` variable substitution.
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def literal_list(values: Iterable[str | int]) -> str:
    return ", ".join(map(literal, values))


def is_one_of(value: str, choices: Collection[str | int]) -> str:
    """Build an `IN` predicate, or `false` if `choices` is empty."""
    return f"({value} IN ({literal_list(choices)}))" if choices else "false"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate_by(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the named columns and compute one column for each aggregate expression."""
    return rows.groupBy(*(F.expr(quoted(column)) for column in by)).agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
