"""DuckDB SQL fragments shared by several query definitions."""

from __future__ import annotations

from gaugeline.functions.csv_text import MISSING_TOKENS

A, B, C, D = (f"column_{letter}_stage_a" for letter in "abcd")
RUN_TIMESTAMP_SQL = "TIMESTAMP '2025-05-01 00:00:00'"
ROW_MEAN = f"({A} + {B} + {C}) / 3"
CODE_PATTERN_SQL = "'[A-Z]{2}[0-9]{3}'"
VALID_CODE = f"coalesce(regexp_full_match(production_code, {CODE_PATTERN_SQL}), false)"
LABELS = "('Comment', 'test', 'This is not Real')"
LATEST_FIRST = "processing_ts DESC, source_file DESC, row_no DESC"
DATA_COLUMNS = {
    "AB": f"production_code, parent_id, child_position, operator, {A}, {B}",
    "CD": f"production_code, unit_id, {A}, {B}, {C}, {D}",
    "EF": f"production_code, parent_id, child_position, comment, {A}, {B}, {C}",
}
ID_EXPRESSIONS = {
    "AB": "md5(concat(production_code, parent_id, child_position, operator))",
    "CD": "md5(concat(production_code, unit_id))",
    "EF": "md5(concat(production_code, parent_id, child_position))",
}


def union_families_sql(layer: str) -> str:
    """Return SQL that unions the three feed, staging or production tables and adds a `family` column."""
    selects = (
        f"SELECT '{family}' AS family, * FROM {family.lower()}_{layer}"
        for family in DATA_COLUMNS
    )
    return "(" + " UNION ALL BY NAME ".join(selects) + ")"


def not_null_sql(family: str) -> str:
    return (
        "("
        + " AND ".join(
            f"{column} IS NOT NULL" for column in DATA_COLUMNS[family].split(", ")
        )
        + ")"
    )


def cleaned_feed_sql(family: str) -> str:
    """Return SQL for the valid, complete and deduplicated rows of a family's feed."""
    return f"""(
        SELECT source_file, row_no, {DATA_COLUMNS[family]}, {RUN_TIMESTAMP_SQL} AS processing_ts
        FROM {family.lower()}_feed
        WHERE {VALID_CODE} AND {not_null_sql(family)}
        QUALIFY row_number() OVER (PARTITION BY source_file, {DATA_COLUMNS[family]} ORDER BY row_no) = 1)"""


def latest_per_id_sql(candidates: str) -> str:
    return f"(FROM {candidates} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1)"


def cd_candidates_sql(source: str = "cd_staging") -> str:
    return f"""(
        SELECT {ID_EXPRESSIONS["CD"]} AS id, left(production_code, 5) AS production_code,
               left(unit_id, 25) AS unit_id, {A}, {B}, {C}, {D}, processing_ts, source_file, row_no
        FROM {source})"""


def ab_candidates_sql(
    source: str = "ab_staging", measures: str = A, key: str = ID_EXPRESSIONS["AB"]
) -> str:
    return f"""(
        SELECT {key} AS id, left(production_code, 5) AS production_code,
               left(parent_id, 25) AS parent_id, left(child_position, 5) AS child_position,
               concat(parent_id, child_position) AS unit_id, left(operator, 255) AS operator,
               {measures}, processing_ts, source_file, row_no
        FROM {source})"""


def ef_candidates_sql(source: str = "ef_staging") -> str:
    return f"""(
        SELECT id, production_code, parent_id, child_position, unit_id, source_file, processing_ts,
               avg(reading) FILTER (label = 'Comment') AS comment,
               avg(reading) FILTER (label = 'test') AS test,
               avg(reading) FILTER (label = 'This is not Real') AS this_is_not_real,
               max(row_no) AS row_no
        FROM (SELECT {ID_EXPRESSIONS["EF"]} AS id, left(production_code, 5) AS production_code,
                     left(parent_id, 25) AS parent_id, left(child_position, 5) AS child_position,
                     concat(parent_id, child_position) AS unit_id, comment AS label,
                     {ROW_MEAN} AS reading, processing_ts, source_file, row_no
              FROM {source})
        GROUP BY ALL)"""


def merge_sql(target: str, candidates: str, update_columns: list[str]) -> str:
    """Return SQL for the rows of `target` after upserting the latest candidate for each ID."""
    replacements = ", ".join(
        f"if(w.id IS NULL, t.{column}, w.{column}) AS {column}"
        for column in update_columns
    )
    return f"""
        SELECT t.* REPLACE ({replacements}) FROM {target} t LEFT JOIN {latest_per_id_sql(candidates)} w ON t.id = w.id
        UNION ALL BY NAME
        SELECT * EXCLUDE (processing_ts, source_file, row_no), {RUN_TIMESTAMP_SQL} AS updated_at
        FROM {latest_per_id_sql(candidates)} WHERE id NOT IN (SELECT id FROM {target})"""


def cd_merge_sql(source: str = "cd_staging") -> str:
    return merge_sql("cd_production", cd_candidates_sql(source), [A, B, C, D])


def ab_merge_sql(source: str = "ab_staging") -> str:
    return merge_sql("ab_production", ab_candidates_sql(source), [A])


def ef_merge_sql(source: str = "ef_staging") -> str:
    return merge_sql(
        "ef_production",
        ef_candidates_sql(source),
        ["comment", "test", "this_is_not_real"],
    )


def number(text_expr: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast_expr = f"try_cast(trim({text_expr}) AS DOUBLE)"
    return f"if(regexp_full_match({text_expr}, {pattern}) AND isfinite({cast_expr}), {cast_expr}, NULL)"


_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)'
_QUOTED_FIELD_PATTERN = r"""'(?s)^"((?:[^"]|"")*)"(.*)$'"""

LISTED_CTE = """
listed AS (
    SELECT object_key AS source_file, last_modified, body FROM landing_objects
    WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv'))"""

# Adds the CTEs `readable` (one row per readable file) and `records` (one row per data record in those files).
PARSED_CTES = rf"""{LISTED_CTE},
texts AS (
    SELECT source_file, last_modified, regexp_replace(try(decode(body)), '^\x{{FEFF}}', '') || chr(10) AS text
    FROM listed),
split AS (
    SELECT source_file, last_modified,
           [[if(starts_with(field, '"'),
                replace(regexp_extract(field, {_QUOTED_FIELD_PATTERN}, 1), '""', '"') || regexp_extract(field, {_QUOTED_FIELD_PATTERN}, 2),
                field)
             FOR field IN regexp_extract_all(line, '({_FIELD_PATTERN})[,\r\n]', 1)]
            FOR line IN regexp_extract_all(text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*[\r\n]')
            IF NOT regexp_full_match(line, '[ \t]*[\r\n]')] AS lines
    FROM texts WHERE regexp_full_match(text, '(?:{_FIELD_PATTERN}[,\r\n])*')),
readable AS MATERIALIZED (
    SELECT source_file, last_modified, lines[1] AS header, lines[2:] AS data FROM split
    WHERE list_max([len(line) FOR line IN lines]) = len(lines[1])),
records AS MATERIALIZED (
    SELECT source_file, row_no, header,
           list_resize([if(field IN {MISSING_TOKENS}, NULL, field) FOR field IN line], len(header)) AS fields
    FROM (SELECT source_file, header, unnest(data) AS line, generate_subscripts(data, 1) AS row_no
          FROM readable))"""


def validation_ctes(registry: str = "schema_registry") -> str:
    """Return `PARSED_CTES` plus a `verdicts` CTE with one validation result per listed file."""
    return f"""{PARSED_CTES},
first_codes AS (
    SELECT source_file, arg_min(fields[list_position(header, 'Production Code')], row_no) AS first_code
    FROM records GROUP BY ALL),
verdicts AS MATERIALIZED (
    SELECT source_file,
           CASE WHEN header IS NULL THEN 'read_error'
                WHEN NOT list_contains(header, 'Production Code') THEN 'missing_code_column'
                WHEN first_code IS NULL THEN 'empty_code_column'
                WHEN family IS NULL THEN 'unknown_family'
                WHEN header = expected_header THEN 'accepted'
                WHEN len(header) = len(expected_header) THEN 'repaired'
                ELSE 'header_mismatch' END AS verdict,
           first_code, family, header AS found_header, expected_header
    FROM listed LEFT JOIN readable USING (source_file) LEFT JOIN first_codes USING (source_file)
    LEFT JOIN {registry} ON family = left(first_code, 2))"""


def ingestion_ctes(registry: str = "schema_registry") -> str:
    """Return `validation_ctes` plus `fates` (each record's drop `reason`, if any) and `staged`."""

    def field_sql(header: str) -> str:
        return f"fields[list_position(expected_header, '{header}')]"

    return f"""{validation_ctes(registry)},
typed AS (
    SELECT source_file, row_no, family, expected_header, fields,
           [if(starts_with(expected_header[place], 'Column'), {number("field")}, NULL)
            FOR field, place IN fields] AS numbers
    FROM records JOIN verdicts USING (source_file) WHERE verdict IN ('accepted', 'repaired')),
faults AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(fields[1], {CODE_PATTERN_SQL}), false) THEN 'invalid_code'
                WHEN row_number() OVER (
                    PARTITION BY source_file, numbers,
                                 [if(numbers[place] IS NULL, field, NULL) FOR field, place IN fields]
                    ORDER BY row_no) > 1 THEN 'duplicate'
                WHEN list_count(fields) < len(fields) THEN 'incomplete'
                WHEN list_count(numbers) < len([1 FOR name IN expected_header IF starts_with(name, 'Column')])
                    THEN 'bad_measure' END AS fault
    FROM typed),
fates AS MATERIALIZED (
    SELECT *, coalesce(fault, if(bool_or(fault = 'bad_measure') OVER (PARTITION BY source_file),
                                 'file_rejected', NULL)) AS reason
    FROM faults),
staged AS MATERIALIZED (
    SELECT source_file, row_no, family,
           'stg_' || first(fields[1]) OVER (PARTITION BY source_file ORDER BY row_no) AS staging_table,
           fields[1] AS production_code, {field_sql("Unit ID")} AS unit_id,
           {field_sql("Parent ID")} AS parent_id, {field_sql("Child Position")} AS child_position,
           {field_sql("Operator")} AS operator, {field_sql("Comment")} AS comment,
           {number(field_sql("Column A Stage A"))} AS {A}, {number(field_sql("Column B Stage A"))} AS {B},
           {number(field_sql("Column C Stage A"))} AS {C}, {number(field_sql("Column D Stage A"))} AS {D},
           {RUN_TIMESTAMP_SQL} AS processing_ts
    FROM fates WHERE reason IS NULL)"""
