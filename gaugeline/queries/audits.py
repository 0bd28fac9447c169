"""Audit queries for feeds, staging and production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.audits import feeds, production, staging
from gaugeline.families import AB, CD, EF
from gaugeline.operators.shape import CD_SHAPE
from gaugeline.plans.compact import compact_staging
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.rehearsal import Sandbox
from gaugeline.sources.snapshot import Snapshot


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows and rows dropped by each cleaning rule, per day and family."""
    return feeds.daily_quality(Snapshot(spark, data_dir).all_feeds())


DAILY_FEED_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{family}' AS family, arrived_at::DATE AS arrival_day,
               count(DISTINCT source_file) AS files, count(*) AS rows_read,
               count(*) FILTER (fate = 'invalid') AS invalid_code_rows,
               count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
               count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
               count(*) FILTER (fate = 'kept') AS kept_rows
        FROM (SELECT *, CASE
                  WHEN NOT {sql.VALID_CODE} THEN 'invalid'
                  WHEN row_no > min(row_no) OVER (PARTITION BY source_file, {columns}) THEN 'duplicate'
                  WHEN NOT {sql.not_null_sql(family)} THEN 'incomplete' ELSE 'kept' END AS fate
              FROM {family.lower()}_feed)
        GROUP BY ALL""" for family, columns in sql.DATA_COLUMNS.items()
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column before cleaning, including the count of rows where it is the only null."""
    return feeds.column_profile(Snapshot(spark, data_dir).all_feeds())


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{family}' AS family, '{column}' AS column_name, count(*) - count({column}) AS null_rows,
               count(*) FILTER ({sql.not_null_sql(family).replace(f"{column} IS NOT", f"{column} IS")})
                   AS sole_null_rows,
               count(DISTINCT {column}) AS distinct_values, max(length({text_expr}))::INT AS max_length,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM {family.lower()}_feed"""
    for family, columns in sql.DATA_COLUMNS.items()
    for column in columns.split(", ")
    for text_expr, numeric_expr in [
        (
            ("NULL::TEXT", column)
            if column.startswith("column_")
            else (column, "NULL::DOUBLE")
        )
    ]
)


def invalid_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the malformed production codes, and show which a simple correction rescues."""
    return feeds.malformed_codes(Snapshot(spark, data_dir).all_feeds())


INVALID_CODE_SUMMARY_SQL = f"""
SELECT family, production_code, count(*) AS feed_rows, count(DISTINCT source_file) AS files,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       if(regexp_full_match(bare, {sql.CODE_PATTERN_SQL}), bare, NULL) AS corrected_code
FROM (SELECT *, upper(regexp_replace(production_code, '[^A-Za-z0-9]', '', 'g')) AS bare
      FROM {sql.union_families_sql("feed")} WHERE NOT regexp_full_match(production_code, {sql.CODE_PATTERN_SQL}))
GROUP BY ALL
"""


def single_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed file holds one production code and is named after it."""
    return feeds.codes_per_file(Snapshot(spark, data_dir).all_feeds())


SINGLE_CODE_CHECK_SQL = f"""
SELECT family, source_file, codes, if(codes = 1, code || '.csv', NULL) AS expected_name,
       CASE WHEN codes = 0 THEN 'missing_code' WHEN codes > 1 THEN 'multiple_codes'
            WHEN string_split(source_file, '/')[-1] = expected_name THEN 'ok'
            ELSE 'name_mismatch' END AS verdict
FROM (SELECT family, source_file, count(DISTINCT production_code) FILTER ({sql.VALID_CODE}) AS codes,
             min(production_code) FILTER ({sql.VALID_CODE}) AS code
      FROM {sql.union_families_sql("feed")} GROUP BY ALL)
"""


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings by EF label, including labels that the pivot ignores."""
    return staging.label_coverage(Snapshot(spark, data_dir).staged(EF))


LABEL_COVERAGE_AUDIT_SQL = f"""
SELECT production_code, comment AS label, count(*) AS staged_rows,
       count(DISTINCT concat(parent_id, child_position)) AS units, avg({sql.ROW_MEAN}) AS mean_reading,
       comment IN {sql.LABELS} AS is_pivoted,
       CASE if(strlen(comment) = length(comment), lower(trim(comment, ' ')), NULL)
           WHEN 'comment' THEN 'Comment' WHEN 'test' THEN 'test'
           WHEN 'this is not real' THEN 'This is not Real' END AS meant_label
FROM ef_staging WHERE comment IS NOT NULL GROUP BY ALL
"""


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate key collisions caused by concatenating business key columns without a separator."""
    snapshot = Snapshot(spark, data_dir)
    return staging.key_collisions(
        {family: snapshot.staged(family) for family in (AB, EF)}
    )


SURROGATE_KEY_COLLISIONS_SQL = f"""
SELECT family, {sql.ID_EXPRESSIONS["AB"]} AS id,
       count(DISTINCT [production_code, parent_id, child_position, operator]) AS business_keys,
       count(*) AS staged_rows, min(parent_id) AS least_parent_id, max(parent_id) AS greatest_parent_id
FROM {sql.union_families_sql("staging")} WHERE family != 'CD'
GROUP BY ALL HAVING business_keys > 1
"""


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that promotion truncates, and any resulting collisions."""
    return staging.truncated_values(Snapshot(spark, data_dir).all_staged())


TRUNCATION_AUDIT_SQL = f"""
WITH widths(column_name, width) AS (
    VALUES ('production_code', 5), ('unit_id', 25), ('parent_id', 25), ('child_position', 5),
           ('operator', 255), ('comment', 255)),
cells AS (
    UNPIVOT {sql.union_families_sql("staging")}
    ON production_code, unit_id, parent_id, child_position, operator, comment
    INTO NAME column_name VALUE cell)
SELECT family, column_name, left(cell, width) AS cut_value, count(*) FILTER (length(cell) > width) AS long_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
FROM cells JOIN widths USING (column_name) GROUP BY ALL HAVING long_rows > 0
"""


def misrouted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that file-level routing sent to the wrong table or family."""
    return staging.misrouted_codes(Snapshot(spark, data_dir).all_staged())


MISROUTED_ROWS_SQL = f"""
SELECT family, staging_table, production_code, staging_table != 'stg_' || production_code AS wrong_table,
       left(production_code, 2) != family AS wrong_family, count(*) AS staged_rows,
       count(DISTINCT source_file) AS files, max(processing_ts) AS last_loaded_at
FROM {sql.union_families_sql("staging")} WHERE wrong_table OR wrong_family GROUP BY ALL
"""


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the production rows still sourced from each CD load, to identify loads that are safe to purge."""
    return staging.load_contributions(Snapshot(spark, data_dir).staged(CD), CD_SHAPE)


LOAD_LINEAGE_SQL = f"""
SELECT source_file, processing_ts, count(*) AS staged_rows, count(DISTINCT id) AS ids,
       count(*) FILTER (place = 1) AS winning_ids, min(place) > 1 AS is_superseded
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FIRST}) AS place
      FROM {sql.cd_candidates_sql()})
GROUP BY ALL
"""


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact AB staging to remove duplicates from reruns and retries, and read it back."""
    staging_area = Sandbox(spark, data_dir).staging_area(AB)
    compact_staging(staging_area, AB)
    return staging_area.read(AB).selectExpr(
        "source_file",
        "processing_ts",
        "row_no",
        "staging_table",
        *AB.columns,
        "first_processing_ts",
        "copies",
    )


STAGING_COMPACTION_SQL = f"""
SELECT source_file, max(processing_ts) AS processing_ts, row_no, staging_table, {sql.DATA_COLUMNS["AB"]},
       min(processing_ts) AS first_processing_ts, count(*) AS copies
FROM ab_staging GROUP BY ALL
"""


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the CD merge by listing every measure value it would insert or update."""
    snapshot = Snapshot(spark, data_dir)
    return production.changed_values(
        snapshot.staged(CD), snapshot.production(CD), CD_SHAPE
    )


MERGE_CHANGE_FEED_SQL = " UNION ALL ".join(
    f"""SELECT w.id, '{measure}' AS measure, if(t.id IS NULL, 'insert', 'update') AS change_type,
               t.{measure} AS old_value, w.{measure} AS new_value, source_file
        FROM {sql.latest_per_id_sql(sql.cd_candidates_sql())} w LEFT JOIN cd_production t ON t.id = w.id
        WHERE old_value IS DISTINCT FROM new_value"""
    for measure in (sql.A, sql.B, sql.C, sql.D)
)


def pivot_erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored label averages that the EF merge would overwrite with null."""
    snapshot = Snapshot(spark, data_dir)
    return production.nulled_values(snapshot.staged(EF), snapshot.production(EF))


PIVOT_ERASURE_AUDIT_SQL = f"WITH pivoted AS {sql.ef_candidates_sql()}" + " UNION ALL ".join(
    f"""SELECT t.id, '{column}' AS column_name, t.{column} AS stored_value, w.source_file, w.processing_ts,
               known.{column} AS recoverable_value
        FROM ef_production t JOIN {sql.latest_per_id_sql("pivoted")} w ON t.id = w.id
        LEFT JOIN {sql.latest_per_id_sql(f"(FROM pivoted WHERE {column} IS NOT NULL)")} known ON t.id = known.id
        WHERE t.{column} IS NOT NULL AND w.{column} IS NULL"""
    for column in ("comment", "test", "this_is_not_real")
)


def production_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the production tables for ids that cannot be recomputed from their stored key columns."""
    return production.id_reproducibility(Snapshot(spark, data_dir).all_production())


PRODUCTION_KEY_AUDIT_SQL = f"""
SELECT family, production_code, count(*) AS stored_rows, count(*) FILTER (fate = 'fits') AS reproducible,
       count(*) FILTER (fate = 'cut') AS possibly_cut, count(*) FILTER (fate IS NULL) AS unexplained
FROM (SELECT *, CASE
          WHEN id = if(family = 'CD', {sql.ID_EXPRESSIONS["CD"]}, {sql.ID_EXPRESSIONS["AB"]}) THEN 'fits'
          WHEN length(if(family = 'CD', unit_id, parent_id)) >= 25 OR length(child_position) >= 5
               OR length(operator) >= 255 THEN 'cut' END AS fate
      FROM {sql.union_families_sql("production")})
GROUP BY ALL
"""
