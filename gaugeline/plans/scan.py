"""Read raw landed files without validating or cleaning them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.functions.sql import quoted
from gaugeline.operators.infer import infer_column_types
from gaugeline.sources.csv_files import explode_records
from gaugeline.sources.landing import Landing
from gaugeline.storage.scratch import Scratch

_UNREADABLE_CONDITION = "rows_before = 0 AND fault IS NOT NULL"

_log = logging.getLogger(__name__)


class UnreadableFileError(ValueError):
    """Raised in strict mode when a file cannot be read as CSV."""


@dataclass(frozen=True)
class ScanResult:
    """The exploded records of all readable files, and the error (`fault`) for each unreadable file."""

    records: DataFrame
    unreadable: DataFrame


def scan_files(landing: Landing, scratch: Scratch, strict: bool = False) -> ScanResult:
    """Read files of any layout as strings. Log a warning for unreadable files, or raise if `strict`."""
    chunks_df = _materialize_chunks(landing, scratch, strict)
    return ScanResult(
        explode_records(chunks_df),
        chunks_df.where(_UNREADABLE_CONDITION).select("source_file", "fault"),
    )


def read_table(landing: Landing, scratch: Scratch) -> DataFrame:
    """Read files with a common header into one DataFrame, using the header's names and inferred types.

    Rows also include `source_file` and `row_no`. An unreadable file raises `UnreadableFileError`.
    To read a single file, pass its key as the landing area's prefix.
    """
    chunks_df = _materialize_chunks(landing, scratch, strict=True)
    headers = [header for (header,) in chunks_df.select("header").distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(f"Expected files with one common header, but found {headers}")
    cast_exprs = (
        f"CAST(fields[{column.column_no - 1}] AS {column.inferred_type}) AS {quoted(column.column_name)}"
        for column in sorted(infer_column_types(chunks_df).collect())
    )
    return explode_records(chunks_df).selectExpr(*cast_exprs, "source_file", "row_no")


def _materialize_chunks(landing: Landing, scratch: Scratch, strict: bool) -> DataFrame:
    chunks = scratch.store(
        landing.read(scratch).pieces(),
        unreadable=f"count_if({_UNREADABLE_CONDITION})",
        example="min(concat(source_file, ' ', fault))",
    )
    if chunks.measured["unreadable"]:
        message = "Unreadable files: {unreadable}. For example, {example}".format(
            **chunks.measured
        )
        if strict:
            raise UnreadableFileError(message)
        _log.warning(message)
    return chunks.rows
