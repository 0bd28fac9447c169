"""Queries that inspect landing files without loading them into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.analytics.header_mapping import suggest_mappings
from gaugeline.audits import landing as audits
from gaugeline.operators.validate import get_repaired_records
from gaugeline.plans.scan import scan_files
from gaugeline.queries.rehearsal import Sandbox
from gaugeline.queries.shared_sql import (
    LISTED_CTE,
    PARSED_CTES,
    union_families_sql,
    number,
    validation_ctes,
)
from gaugeline.sources.csv_files import CsvFiles
from gaugeline.sources.snapshot import Snapshot
from gaugeline.storage.scratch import Scratch


def _read_archived_files(snapshot: Snapshot) -> CsvFiles:
    return snapshot.landing().read(Scratch(snapshot.spark))


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the CSV files in the landing folder, including empty files."""
    return (
        Sandbox(spark, data_dir)
        .landing_folder()
        .manifest()
        .select("source_file", "size_bytes")
    )


FILE_DISCOVERY_SQL = f"WITH {LISTED_CTE} SELECT source_file, octet_length(body) AS size_bytes FROM listed"


def file_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing file paths against the `raw/<family><three digits>.csv` naming convention."""
    snapshot = Snapshot(spark, data_dir)
    prefixes = [family.name for family in snapshot.registry()]
    return audits.check_file_names(snapshot.landing().manifest(), "raw", prefixes)


FILE_NAME_CHECK_SQL = rf"""
WITH {LISTED_CTE}
SELECT source_file, octet_length(body) AS size_bytes,
       coalesce(regexp_full_match(source_file, 'raw/' || family || '[0-9]{{3}}\.csv'), false) AS name_ok,
       family IS NOT NULL AS base_name_ok, family AS name_family
FROM listed LEFT JOIN schema_registry ON regexp_matches(source_file, '/' || family || '[0-9]{{3}}\.csv$')
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a folder of CSV files with mixed layouts, returning each record with its file's header."""
    sandbox = Sandbox(spark, data_dir)
    return scan_files(sandbox.landing_folder(), sandbox.scratch).records


CSV_SCAN_SQL = f"WITH {PARSED_CTES} FROM records"


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type that schema inference would assign to each column of each file."""
    return audits.inferred_types(_read_archived_files(Snapshot(spark, data_dir)))


CSV_TYPE_INFERENCE_SQL = f"""
WITH {PARSED_CTES},
names AS (
    SELECT source_file, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM readable),
cells AS (
    SELECT source_file, row_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM records)
SELECT source_file, column_no, column_name, count(row_no) - count(field) AS missing_values,
       CASE WHEN count(row_no) = 0 THEN 'string'
            WHEN count(try_cast(trim(field) AS BIGINT)) FILTER (regexp_full_match(field, ' *[+-]?[0-9]+ *'))
                 = count(row_no) THEN 'bigint'
            WHEN count({number("field")}) = count(field) THEN 'double'
            WHEN count(*) FILTER (lower(field) IN ('true', 'false')) = count(field) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM names LEFT JOIN cells USING (source_file, column_no)
GROUP BY ALL
"""


def family_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the family of each file that has a production code, or null if it isn't registered."""
    files_with_code_df = header_validation(spark, data_dir).where(
        "first_code IS NOT NULL"
    )
    return files_with_code_df.select("source_file", "first_code", "family")


FAMILY_DETECTION_SQL = f"""
WITH {validation_ctes()} SELECT source_file, first_code, family FROM verdicts WHERE first_code IS NOT NULL
"""


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file's header is accepted, repaired or rejected, with actual and expected headers."""
    snapshot = Snapshot(spark, data_dir)
    return audits.header_check_results(
        _read_archived_files(snapshot), snapshot.registry()
    )


HEADER_VALIDATION_SQL = f"WITH {validation_ctes()} FROM verdicts"


def header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of repaired files with the corrected header used to load them."""
    snapshot = Snapshot(spark, data_dir)
    return get_repaired_records(_read_archived_files(snapshot), snapshot.registry())


HEADER_REPAIR_SQL = f"""
WITH {validation_ctes()}
SELECT source_file, row_no, expected_header AS header, fields
FROM records JOIN verdicts USING (source_file) WHERE verdict = 'repaired'
"""


def header_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns header repair renames and where it would map values to the wrong column."""
    snapshot = Snapshot(spark, data_dir)
    return audits.renamed_columns(_read_archived_files(snapshot), snapshot.registry())


HEADER_REPAIR_AUDIT_SQL = f"""
WITH {validation_ctes()}
SELECT * EXCLUDE (expected_header), list_position(expected_header, found_name) AS belongs_at
FROM (SELECT source_file, generate_subscripts(found_header, 1)::INT AS column_no, family,
             unnest(found_header) AS found_name, unnest(expected_header) AS expected_name, expected_header
      FROM verdicts WHERE verdict = 'repaired')
WHERE found_name != expected_name
"""


def header_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct header layouts in landing files to detect schema drift."""
    snapshot = Snapshot(spark, data_dir)
    return audits.header_layouts(_read_archived_files(snapshot), snapshot.registry())


HEADER_LAYOUT_DRIFT_SQL = f"""
WITH {PARSED_CTES}
SELECT header, count(*) AS files, sum(len(data))::BIGINT AS data_records,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen, family AS registry_family
FROM readable LEFT JOIN schema_registry ON header = expected_header
GROUP BY ALL
"""


def suggest_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest column names based on content for files with a missing or invalid header."""
    snapshot = Snapshot(spark, data_dir)
    return suggest_mappings(_read_archived_files(snapshot), snapshot.registry())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a different path, which would be staged twice."""
    return audits.find_duplicate_files(Snapshot(spark, data_dir).landing().listed())


RESENT_FILES_SQL = f"""
WITH {LISTED_CTE}
SELECT source_file,
       first(source_file) OVER (PARTITION BY body ORDER BY last_modified, source_file) AS original_file,
       octet_length(body) AS size_bytes, count(*) OVER (PARTITION BY body) AS group_size
FROM listed WHERE octet_length(body) > 0
QUALIFY source_file != original_file
"""


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files were never loaded, modified since their last load, or loaded repeatedly."""
    snapshot = Snapshot(spark, data_dir)
    return audits.backlog(snapshot.landing().manifest(), snapshot.all_staged().values())


LANDING_BACKLOG_SQL = f"""
WITH {LISTED_CTE}
SELECT source_file, count(DISTINCT processing_ts) AS loads, max(processing_ts) AS last_loaded_at,
       CASE WHEN loads = 0 THEN 'new' WHEN last_modified > last_loaded_at THEN 'changed'
            ELSE 'current' END AS state
FROM listed LEFT JOIN {union_families_sql("staging")} USING (source_file)
GROUP BY source_file, last_modified
"""
