"""Landing area audits: file names, headers, column types, duplicate files and backlog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gaugeline.families import Registry
from gaugeline.functions.sql import (
    with_columns,
    is_one_of,
    literal,
    aggregate_by,
    union_all,
)
from gaugeline.operators.infer import infer_column_types
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.validate import check_headers, header_of
from gaugeline.sources.csv_files import CsvFiles
from gaugeline.storage.scratch import Scratch

_NUMBERED_NAME = r"(?s)\A(.*)[0-9]{3}\.csv\z"


def _name_prefix_expr(prefixes: Sequence[str]) -> str:
    """Extract the prefix from a base name like `<prefix><three digits>.csv`, or null if no prefix matches."""
    base_name = "substring_index(source_file, '/', -1)"
    prefix = f"regexp_extract({base_name}, {literal(_NUMBERED_NAME)}, 1)"
    return f"IF({base_name} RLIKE {literal(_NUMBERED_NAME)} AND {is_one_of(prefix, prefixes)}, {prefix}, NULL)"


def check_file_names(
    manifest: DataFrame, directory: str, prefixes: Sequence[str]
) -> DataFrame:
    """Validate each file key against `<directory>/<prefix><three digits>.csv`.

    The directory and prefixes are matched literally. `base_name_ok` ignores the directory, and
    `name_family` is the matched prefix.
    """
    in_directory = f"source_file = concat({literal(directory + '/')}, substring_index(source_file, '/', -1))"
    return with_columns(manifest, name_family=_name_prefix_expr(prefixes)).selectExpr(
        "source_file",
        "size_bytes",
        f"name_family IS NOT NULL AND {in_directory} AS name_ok",
        "name_family IS NOT NULL AS base_name_ok",
        "name_family",
    )


def filter_well_named_files(manifest: DataFrame, registry: Registry) -> DataFrame:
    """Filter a manifest to files named `<family><three digits>.csv`, in any directory."""
    return manifest.where(
        f"{_name_prefix_expr([family.name for family in registry])} IS NOT NULL"
    )


def header_check_results(files: CsvFiles, registry: Registry) -> DataFrame:
    """Return the actual header, expected header and validation verdict for each file."""
    checked = check_headers(files, registry).where("rows_before = 0")
    return checked.selectExpr(
        "source_file",
        "verdict",
        "IF(fault IS NULL, first_code, NULL) AS first_code",
        "family",
        "IF(fault IS NULL, header, NULL) AS found_header",
        "expected_header",
    )


def renamed_columns(files: CsvFiles, registry: Registry) -> DataFrame:
    """List the columns that header repair renames.

    A non-null `belongs_at` means that the family expects this name at another position, so the
    repair loads the column's values under the wrong name.
    """
    repaired = header_check_results(files, registry).where("verdict = 'repaired'")
    columns = repaired.selectExpr(
        "*", "posexplode(found_header) AS (position, found_name)"
    )
    return columns.where("found_name != expected_header[position]").selectExpr(
        "source_file",
        "position + 1 AS column_no",
        "family",
        "found_name",
        "expected_header[position] AS expected_name",
        "nullif(int(array_position(expected_header, found_name)), 0) AS belongs_at",
    )


def header_layouts(files: CsvFiles, registry: Registry) -> DataFrame:
    """List the distinct headers of readable files, with file and record counts and first/last seen times."""
    layouts = aggregate_by(
        files.pieces().where("fault IS NULL"),
        ["header"],
        files="count_if(rows_before = 0)",
        data_records="sum(size(records))",
        first_seen="min(last_modified)",
        last_seen="max(last_modified)",
    )
    when_clauses = " ".join(
        f"WHEN {header_of(family)} THEN {literal(family.name)}" for family in registry
    )
    return with_columns(layouts, registry_family=f"CASE header {when_clauses} END")


def inferred_types(files: CsvFiles) -> DataFrame:
    """Return the type that pandas-style schema inference would assign to each column of each file.

    This finds identifiers that would lose their leading zeros and measures that would be read as strings.
    """
    return infer_column_types(files.pieces(), ["source_file"])


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """List byte-for-byte duplicates of earlier files, given a manifest with a `body` column.

    File contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    scratch = Scratch(files.sparkSession)
    hashed = with_columns(files.where("size_bytes > 0"), digest="sha2(body, 256)").drop(
        "body"
    )
    digests = scratch.store(hashed).rows
    groups = aggregate_by(
        digests,
        ["digest"],
        original_file="min(struct(last_modified, source_file)).source_file",
        group_size="count(1)",
    )
    grouped = join_lookup(
        digests, scratch.store(groups.where("group_size > 1")), ["digest"]
    )
    duplicates = grouped.where("source_file != original_file")
    return duplicates.select("source_file", "original_file", "size_bytes", "group_size")


def backlog(manifest: DataFrame, staged: Iterable[DataFrame]) -> DataFrame:
    """Return each landed file's load count and state: new, changed or current."""
    loads = aggregate_by(
        union_all(df.select("source_file", "processing_ts") for df in staged),
        ["source_file"],
        loads="count(DISTINCT processing_ts)",
        last_loaded_at="max(processing_ts)",
    )
    return manifest.join(loads, "source_file", "left").selectExpr(
        "source_file",
        "coalesce(loads, 0) AS loads",
        "last_loaded_at",
        """CASE WHEN last_loaded_at IS NULL THEN 'new'
                WHEN last_modified > last_loaded_at THEN 'changed'
                ELSE 'current' END AS state""",
    )
