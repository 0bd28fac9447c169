"""Cleaning transformations for rows already parsed into named, typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gaugeline.families import METADATA_COLUMNS, CODE
from gaugeline.functions.sql import with_columns, literal, quoted, aggregate_by
from gaugeline.functions.values import CODE_PATTERN, is_complete, is_well_formed
from gaugeline.session import resolve_run_timestamp

_LINEAGE_COLUMNS = ("source_file", "row_no")


def data_columns(rows: DataFrame) -> list[str]:
    """Return the source file's columns, excluding pipeline metadata columns."""
    return [column for column in rows.columns if column not in METADATA_COLUMNS]


def keep_valid_codes(
    rows: DataFrame, column: str = CODE, pattern: str = CODE_PATTERN
) -> DataFrame:
    """Keep rows with a well-formed production code, of whichever family."""
    if column not in rows.columns:
        raise ValueError(f"The rows have no {column!r} column, only {rows.columns}")
    return rows.where(is_well_formed(quoted(column), pattern))


def drop_incomplete_rows(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any data column. Empty strings are not treated as null."""
    return rows.where(is_complete(columns or data_columns(rows)))


def drop_repeated_rows(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows on the data columns within each file, keeping the first occurrence.

    Returns `source_file`, `row_no` and the data columns. Input without `source_file` is treated as one file.
    """
    columns = columns or data_columns(rows)
    lineage_columns = [column for column in _LINEAGE_COLUMNS if column in rows.columns]
    output_columns = [quoted(column) for column in (*lineage_columns, *columns)]
    if "row_no" not in lineage_columns:
        return rows.select(*output_columns).distinct()
    return aggregate_by(
        rows, [*lineage_columns[:-1], *columns], row_no="min(row_no)"
    ).select(*output_columns)


def add_processing_ts(rows: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Set `processing_ts` to the run timestamp."""
    return with_columns(rows, processing_ts=literal(resolve_run_timestamp(clock)))


def clean_rows(
    rows: DataFrame, clock: datetime | None = None, code_column: str = CODE
) -> DataFrame:
    """Drop rows with malformed codes or nulls, deduplicate within each file, and add `processing_ts`."""
    return add_processing_ts(
        drop_repeated_rows(drop_incomplete_rows(keep_valid_codes(rows, code_column))),
        clock,
    )
