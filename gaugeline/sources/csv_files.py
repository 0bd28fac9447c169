"""CSV files of any schema and size, represented as a DataFrame of chunks.

A chunk is a small, self-contained CSV text: a file's header plus a range of its records. Most files
fit in one chunk, so file-level checks are evaluated within a single row, without a shuffle.
Large files are split into chunks that are parsed in parallel and exchange only file-level values.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.functions.csv_text import (
    parse_fields,
    missing_as_null,
    pad_fields,
    split_records,
)
from gaugeline.functions.sql import with_columns, aggregate_by
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch

CHUNK_COLUMNS = ("source_file", "last_modified", "rows_before")


def decode(raw_df: DataFrame) -> DataFrame:
    """Decode `content` as UTF-8 into `text`, stripping the byte order mark. Set `fault` if it is invalid."""
    text_expr = "CAST(content AS STRING)"
    validated_df = with_columns(
        raw_df,
        fault=f"coalesce(fault, IF(is_valid_utf8({text_expr}), NULL, 'is not UTF-8'))",
    )
    return validated_df.selectExpr(
        *CHUNK_COLUMNS,
        "fault",
        f"""CASE WHEN fault IS NOT NULL THEN NULL
                 WHEN startswith({text_expr}, '\\uFEFF') THEN CAST(substring(content, 4) AS STRING)
                 ELSE {text_expr} END AS text""",
    )


def first_non_null_expr(value_expr: str) -> str:
    """Return SQL for the first non-null result of a string expression applied to each `record` in a chunk."""
    return f"aggregate(records, CAST(NULL AS STRING), (found, record) -> coalesce(found, {value_expr}))"


@dataclass(frozen=True)
class CsvFiles:
    """Decoded chunks: `whole` holds single-chunk files, and `split` the chunks of larger files, if any."""

    scratch: Scratch
    whole: DataFrame
    split: DataFrame | None = None

    def pieces(self, **file_exprs: str) -> DataFrame:
        """Parse the chunks.

        Returns `CHUNK_COLUMNS` plus `header`, the data `records` with missing fields as null, and
        `fault`, the reason a file is unreadable. `file_exprs` define file-level columns over `header`
        and `records`; all chunks of a file get the first non-null value across those chunks.
        Every file has exactly one chunk with `rows_before` 0, and `is_split` indicates that it may have more.
        """
        split_df = None if self.split is None else _parse(self.split, file_exprs)
        return self._share(
            _parse(self.whole, file_exprs), split_df, ["fault", *file_exprs]
        )

    def find(self, chunks_df: DataFrame, **file_exprs: str) -> DataFrame:
        """Add more file-level columns to chunks whose header and records were modified after parsing."""
        evaluated_df = _select_with_pushdown_barrier(
            chunks_df, chunks_df.columns, file_exprs
        )
        split_df = None if self.split is None else evaluated_df.where("is_split")
        return self._share(evaluated_df.where("NOT is_split"), split_df, file_exprs)

    def _share(
        self,
        unsplit_df: DataFrame,
        split_df: DataFrame | None,
        columns: Collection[str],
    ) -> DataFrame:
        """Propagate file-level `columns` to all chunks of each file.

        Split chunks are materialized so that a file's validation result and rows come from the same read.
        """
        unsplit_df = with_columns(unsplit_df, is_split="false")
        if split_df is None:
            return unsplit_df
        materialized_df = self.scratch.store(split_df).rows
        agg_exprs = {
            name: f"min_by({name}, rows_before) FILTER (WHERE {name} IS NOT NULL)"
            for name in columns
        }
        file_values = self.scratch.store(
            aggregate_by(materialized_df, ["source_file"], **agg_exprs)
        )
        return unsplit_df.unionByName(
            with_columns(
                join_lookup(
                    materialized_df.drop(*columns), file_values, ["source_file"]
                ),
                is_split="true",
            )
        )


def explode_records(chunks_df: DataFrame) -> DataFrame:
    """Return `source_file`, `row_no`, `header` and `fields` for each record of a readable file."""
    exploded_df = chunks_df.where("fault IS NULL").selectExpr(
        "source_file",
        "rows_before",
        "header",
        "posexplode(records) AS (position, record)",
    )
    return exploded_df.selectExpr(
        "source_file",
        "rows_before + position + 1 AS row_no",
        "header",
        f"{pad_fields('record', 'size(header)')} AS fields",
    )


def _parse(decoded_df: DataFrame, file_exprs: dict[str, str]) -> DataFrame:
    # Append a sentinel line, which parses as a separate record unless there is an unclosed quote.
    lines_df = with_columns(decoded_df, lines=split_records(r"concat(text, '\n.')"))
    parsed_df = with_columns(
        lines_df,
        header=parse_fields("lines[0]"),
        records=f"""transform(slice(lines, 2, greatest(size(lines) - 2, 0)),
                              line -> {missing_as_null(parse_fields("line"))})""",
        fault="""CASE WHEN fault IS NOT NULL THEN fault
                      WHEN element_at(lines, -1) != '.' THEN 'leaves a quote open'
                      WHEN size(lines) = 1 THEN 'has no record' END""",
    )
    column_exprs = {
        "header": "header",
        "records": "records",
        "fault": """coalesce(fault, IF(exists(records, record -> size(record) > size(header)),
                                       'has a record wider than its header', NULL))""",
        **file_exprs,
    }
    return _select_with_pushdown_barrier(parsed_df, CHUNK_COLUMNS, column_exprs)


def _select_with_pushdown_barrier(
    df: DataFrame, passthrough_columns: Collection[str], column_exprs: dict[str, str]
) -> DataFrame:
    """Select expressions through a generator to block predicate pushdown, which would recompute them per filter."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return df.selectExpr(
        *passthrough_columns, f"explode(array(struct({fields}))) AS computed"
    ).select(*passthrough_columns, "computed.*")
