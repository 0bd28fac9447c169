"""Record families: the supported CSV schemas for measurement files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

CODE_HEADER = "Production Code"
CODE = "production_code"

# Sort key that orders staged rows from earliest to latest.
STAGED_ORDER = ("processing_ts", "source_file", "row_no")
# Columns that the pipeline adds to the source columns.
METADATA_COLUMNS = (*STAGED_ORDER, "arrived_at", "staging_table")

_MEASURE_HEADER = re.compile(r"Column \w+ Stage \w+")
_MAX_FAMILIES = 26 * 26


def column_name(header: str) -> str:
    """Convert a CSV header to its snake_case column name: `Unit ID` becomes `unit_id`."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


@dataclass(frozen=True)
class Family:
    """One CSV layout, chosen by the two letters that a file's production codes start with.

    Measures are stored as doubles and all other columns as verbatim text. Unless
    `measure_headers` names them, the measures are the headers like `Column A Stage A`.
    """

    name: str
    header: Sequence[str]
    measure_headers: Sequence[str] | None = None

    def __post_init__(self) -> None:
        measures = self.measure_headers
        if measures is None:
            measures = filter(_MEASURE_HEADER.fullmatch, self.header)
        object.__setattr__(self, "header", tuple(self.header))
        object.__setattr__(self, "measure_headers", tuple(measures))

        if not re.fullmatch("[A-Z]{2}", self.name):
            raise ValueError(
                f"A family is named by two capital letters, not {self.name!r}"
            )
        if CODE_HEADER not in self.header:
            raise ValueError(f"Family {self.name} has no {CODE_HEADER!r} column")
        if len(set(self.columns) - {"", *METADATA_COLUMNS}) < len(self.columns):
            raise ValueError(
                f"Family {self.name} has a repeated, empty or reserved name in {self.columns}"
            )
        if not set(self.measure_headers) <= set(self.header) - {CODE_HEADER}:
            raise ValueError(
                f"Family {self.name} cannot have the measures {self.measure_headers}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(map(column_name, self.header))

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(map(column_name, self.measure_headers))

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.measures)

    @property
    def code_position(self) -> int:
        return self.header.index(CODE_HEADER)

    @property
    def measure_positions(self) -> tuple[int, ...]:
        return tuple(map(self.header.index, self.measure_headers))

    @property
    def data_schema(self) -> str:
        return ", ".join(
            f"`{column}` {'double' if column in self.measures else 'string'}"
            for column in self.columns
        )

    @property
    def feed_schema(self) -> str:
        """Schema of rows that are parsed but not yet cleaned."""
        return f"{self.data_schema}, source_file string, row_no bigint, arrived_at timestamp_ntz"

    @property
    def staging_schema(self) -> str:
        return (
            f"{self.data_schema}, processing_ts timestamp_ntz, source_file string, "
            "row_no bigint, staging_table string"
        )


Registry = Sequence[Family]

# Source file headers for child units by operator (AB), units (CD), and child units by comment (EF).
AB = Family(
    "AB",
    [
        CODE_HEADER,
        "Parent ID",
        "Child Position",
        "Operator",
        "Column A Stage A",
        "Column B Stage A",
    ],
)
CD = Family(
    "CD",
    [
        CODE_HEADER,
        "Unit ID",
        "Column A Stage A",
        "Column B Stage A",
        "Column C Stage A",
        "Column D Stage A",
    ],
)
EF = Family(
    "EF",
    [
        CODE_HEADER,
        "Parent ID",
        "Child Position",
        "Comment",
        "Column A Stage A",
        "Column B Stage A",
        "Column C Stage A",
    ],
)
STANDARD_FAMILIES: Registry = (AB, CD, EF)


def registry_from_table(table: DataFrame) -> Registry:
    """Build a registry from a table with `family` and `expected_header` columns."""
    rows = table.select("family", "expected_header").take(_MAX_FAMILIES + 1)
    if len({row.family for row in rows}) < len(rows):
        raise ValueError("The registry table names a family twice")
    return tuple(Family(name, header) for name, header in sorted(rows))
