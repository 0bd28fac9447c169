"""Detect each file's family from its content, then accept, repair or reject the file."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from gaugeline.families import CODE_HEADER, Family, Registry
from gaugeline.functions.sql import with_columns, literal, literal_list
from gaugeline.functions.values import (
    CODE_PATTERN,
    ascii_lower,
    is_number,
    is_well_formed,
    staging_table_name,
)
from gaugeline.sources.csv_files import CsvFiles, explode_records, first_non_null_expr

HEADER_VALID_CONDITION = "verdict IN ('accepted', 'repaired')"


def family_lookup_expr(
    registry: Registry, value_fn: Callable[[Family], str], name_expr: str = "family"
) -> str:
    """Build a CASE expression that maps each family name to `value_fn(family)`, and unknown names to null."""
    if not registry:
        raise ValueError("The registry has no family")
    when_clauses = " ".join(
        f"WHEN {literal(family.name)} THEN {value_fn(family)}" for family in registry
    )
    return f"CASE {name_expr} {when_clauses} END"


def header_of(family: Family) -> str:
    return f"array({literal_list(family.header)})"


def check_headers(files: CsvFiles, registry: Registry, **findings: str) -> DataFrame:
    """Return the file chunks with `first_code`, `family`, `expected_header` and `verdict`.

    The family is determined by the first two characters of the file's first production code, even
    if that code is malformed. A header that differs from the family's but has the same column count
    is `repaired`: columns are renamed by position and never reordered.
    """
    code_position = f"int(array_position(header, {literal(CODE_HEADER)})) - 1"
    chunks_df = files.pieces(
        first_code=first_non_null_expr(f"get(record, {code_position})"), **findings
    )
    code_prefix = "substring(first_code, 1, 2)"
    classified_df = with_columns(
        chunks_df,
        family=f"IF(fault IS NULL, {family_lookup_expr(registry, lambda f: literal(f.name), code_prefix)}, NULL)",
        expected_header=f"IF(fault IS NULL, {family_lookup_expr(registry, header_of, code_prefix)}, NULL)",
    )
    return with_columns(
        classified_df,
        verdict=f"""CASE
            WHEN fault IS NOT NULL THEN 'read_error'
            WHEN NOT array_contains(header, {literal(CODE_HEADER)}) THEN 'missing_code_column'
            WHEN first_code IS NULL THEN 'empty_code_column'
            WHEN family IS NULL THEN 'unknown_family'
            WHEN header = expected_header THEN 'accepted'
            WHEN size(header) = size(expected_header) THEN 'repaired'
            ELSE 'header_mismatch' END""",
    )


def get_repaired_records(files: CsvFiles, registry: Registry) -> DataFrame:
    """Return the exploded records of repaired files, with each header replaced by the family's."""
    repaired_df = check_headers(files, registry).where("verdict = 'repaired'")
    return explode_records(with_columns(repaired_df, header="expected_header"))


def validate_files(
    files: CsvFiles, registry: Registry, code_pattern: str = CODE_PATTERN
) -> DataFrame:
    """Return the `check_headers` result with each file's final `status`, `detail` and `staging_table`.

    A record is valid if it has a well-formed code and no missing fields. The entire file is routed
    to the table of its first valid record, unless any valid record has a non-numeric measure.
    Deduplication affects neither decision, so both are made here, before any records are shuffled.
    """
    return _validate_files(
        partial(check_headers, files, registry), registry, code_pattern
    )


def validate_files_by_column_name(
    files: CsvFiles, registry: Registry, code_pattern: str = CODE_PATTERN
) -> DataFrame:
    """Like `validate_files`, but resolve columns by name and the family by the first well-formed code.

    Name matching ignores ASCII case and surrounding spaces, and uses the first of any duplicate
    names. Extra columns are dropped. Files missing any of their family's columns are excluded.
    """
    normalized_header = f"transform(header, name -> {ascii_lower('trim(name)')})"

    def position_expr(name_expr: str) -> str:
        return f"int(array_position({normalized_header}, {ascii_lower(f'trim({name_expr})')})) - 1"

    first_code = first_non_null_expr(
        f"IF({is_well_formed('get(record, at)', code_pattern)}, get(record, at), NULL)"
    )
    # Use a single-element array so the code's position is looked up once per chunk, not once per record.
    chunks_df = files.pieces(
        first_code=f"transform(array({position_expr(literal(CODE_HEADER))}), at -> {first_code})[0]"
    )
    classified_df = with_columns(
        chunks_df.where("fault IS NULL"),
        family="substring(first_code, 1, 2)",
        verdict="'repaired'",
    )
    classified_df = with_columns(
        classified_df, expected_header=family_lookup_expr(registry, header_of)
    )
    positions_df = with_columns(
        classified_df,
        places=f"transform(expected_header, wanted -> {position_expr('wanted')})",
    )
    reordered_df = with_columns(
        positions_df.where("array_min(places) >= 0"),
        header="expected_header",
        records="transform(records, record -> transform(places, at -> get(record, at)))",
    )
    return _validate_files(
        partial(files.find, reordered_df.drop("places")), registry, code_pattern
    )


def _validate_files(
    get_checked_chunks: Callable[..., DataFrame], registry: Registry, code_pattern: str
) -> DataFrame:
    """Run the record-level checks and assign each file its status.

    `get_checked_chunks` must return chunks like `check_headers`, including the findings passed to it.
    """

    def valid_code_condition(family: Family) -> str:
        return is_well_formed(f"get(record, {family.code_position})", code_pattern)

    def valid_record_condition(family: Family) -> str:
        return f"size(array_compact(record)) = size(header) AND {valid_code_condition(family)}"

    def first_non_numeric_expr(family: Family, position: int) -> str:
        field = f"get(record, {position})"
        first_non_numeric = first_non_null_expr(
            f"IF(NOT {is_number(field)} AND {valid_record_condition(family)}, {field}, NULL)"
        )
        return f"IF(size(header) > {position}, {first_non_numeric}, NULL)"

    def build_measure_checks(family: Family) -> dict[str, str]:
        return {
            f"text_{family.code_position}_{position}": first_non_numeric_expr(
                family, position
            )
            for position in family.measure_positions
        }

    # Name findings by column position so that families with similar layouts share them.
    findings = {}
    for family in registry:
        code = f"get(record, {family.code_position})"
        findings[f"coded_{family.code_position}"] = first_non_null_expr(
            f"IF({valid_code_condition(family)}, {code}, NULL)"
        )
        findings[f"sound_{family.code_position}"] = first_non_null_expr(
            f"IF({valid_record_condition(family)}, {code}, NULL)"
        )
        findings |= build_measure_checks(family)

    findings_df = with_columns(
        get_checked_chunks(**findings),
        first_valid_code=family_lookup_expr(
            registry, lambda family: f"coded_{family.code_position}"
        ),
        route_code=family_lookup_expr(
            registry, lambda family: f"sound_{family.code_position}"
        ),
        stray_text=family_lookup_expr(
            registry,
            lambda family: f"coalesce({', '.join([*build_measure_checks(family), 'NULL'])})",
        ),
    )
    status_df = with_columns(
        findings_df,
        status=f"""CASE
            WHEN NOT {HEADER_VALID_CONDITION} THEN verdict
            WHEN first_valid_code IS NULL THEN 'no_valid_rows'
            WHEN route_code IS NULL THEN 'empty_after_cleaning'
            WHEN stray_text IS NOT NULL THEN 'bad_measure'
            ELSE 'loaded' END""",
    )
    result_df = with_columns(
        status_df,
        staging_table=f"IF(status = 'loaded', {staging_table_name('route_code')}, NULL)",
        detail="""CASE status
            WHEN 'read_error' THEN fault
            WHEN 'missing_code_column' THEN concat('has the header ', string(header))
            WHEN 'unknown_family' THEN concat('starts with the code ', first_code)
            WHEN 'header_mismatch'
                THEN concat('has the header ', string(header), ', not ', string(expected_header))
            WHEN 'bad_measure' THEN concat('has the measure ', stray_text) END""",
    )
    return result_df.drop(*findings, "first_valid_code", "route_code", "stray_text")
