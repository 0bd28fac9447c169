"""Cleaning and routing queries for the feeds, which contain already parsed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.families import AB, CD, EF
from gaugeline.functions.sql import aggregate_by
from gaugeline.operators import clean
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.route import route_files
from gaugeline.operators.stack import union_families
from gaugeline.plans.ingest import ingest_parsed
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.rehearsal import RUN_TIMESTAMP, Sandbox
from gaugeline.sources.snapshot import Snapshot


def _route_feed_files(snapshot: Snapshot) -> DataFrame:
    return union_families(snapshot.all_feeds(), lambda family, df: route_files(df))


def valid_code_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the CD feed rows that have a well-formed production code."""
    return clean.keep_valid_codes(Snapshot(spark, data_dir).feed(CD))


VALID_CODE_FILTER_SQL = f"FROM cd_feed WHERE {sql.VALID_CODE}"


def empty_file_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed files that are skipped because they have no rows with a well-formed code."""
    return _route_feed_files(Snapshot(spark, data_dir)).selectExpr(
        "family",
        "source_file",
        "rows_read",
        "valid_code_rows",
        "status = 'no_valid_rows' AS skipped",
    )


EMPTY_FILE_GUARD_SQL = f"""
SELECT family, source_file, count(*) AS rows_read, count(*) FILTER ({sql.VALID_CODE}) AS valid_code_rows,
       NOT bool_or({sql.VALID_CODE}) AS skipped
FROM {sql.union_families_sql("feed")} GROUP BY ALL
"""


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows within each EF feed file, keeping the first occurrence."""
    return clean.drop_repeated_rows(Snapshot(spark, data_dir).feed(EF))


DROP_DUPLICATE_ROWS_SQL = f"""
SELECT source_file, row_no, {sql.DATA_COLUMNS["EF"]} FROM ef_feed
QUALIFY row_number() OVER (PARTITION BY source_file, {sql.DATA_COLUMNS["EF"]} ORDER BY row_no) = 1
"""


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop AB feed rows with a null in any data column."""
    return clean.drop_incomplete_rows(Snapshot(spark, data_dir).feed(AB))


DROP_NULL_ROWS_SQL = f"FROM ab_feed WHERE {sql.not_null_sql('AB')}"


def processing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp to the CD feed as `processing_ts`."""
    return clean.add_processing_ts(Snapshot(spark, data_dir).feed(CD), RUN_TIMESTAMP)


PROCESSING_TIMESTAMP_SQL = (
    f"SELECT *, {sql.RUN_TIMESTAMP_SQL} AS processing_ts FROM cd_feed"
)


def clean_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the AB feed in one call."""
    return clean.clean_rows(Snapshot(spark, data_dir).feed(AB), RUN_TIMESTAMP)


CLEAN_FILE_ROWS_SQL = f"FROM {sql.cleaned_feed_sql('AB')}"


def route_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target staging table for each feed file that is non-empty after cleaning."""
    routes_df = _route_feed_files(Snapshot(spark, data_dir)).where("status = 'loaded'")
    return routes_df.select("family", "source_file", "staging_table")


ROUTE_BY_CONTENT_SQL = " UNION ALL ".join(
    f"""SELECT '{family}' AS family, source_file, 'stg_' || arg_min(production_code, row_no) AS staging_table
        FROM {sql.cleaned_feed_sql(family)} GROUP BY ALL"""
    for family in sql.DATA_COLUMNS
)


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned EF feed into new staging tables and read them back."""
    sandbox = Sandbox(spark, data_dir)
    staging_area = sandbox.staging_area()
    ingest_parsed(sandbox.snapshot.feed(EF), EF, staging_area, RUN_TIMESTAMP)
    return staging_area.read(EF)


STAGING_APPEND_SQL = f"""
SELECT *, 'stg_' || first(production_code) OVER (PARTITION BY source_file ORDER BY row_no) AS staging_table
FROM {sql.cleaned_feed_sql("EF")}
"""


def route_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each cleaned CD feed file to existing staging and report its status and target table."""
    sandbox = Sandbox(spark, data_dir)
    staging_area = sandbox.staging_area(CD)
    routes_df = ingest_parsed(
        sandbox.snapshot.feed(CD), CD, staging_area, RUN_TIMESTAMP
    )

    staged_df = staging_area.read_all([CD])
    append_counts_df = aggregate_by(
        staged_df.where("append_no > 1"), ["source_file"], rows_appended="count(1)"
    )
    table_stats_df = aggregate_by(
        staged_df,
        ["staging_table"],
        table_is_new="min(append_no) > 1",
        table_rows="count(1)",
    )
    file_stats_df = routes_df.join(append_counts_df, "source_file", "left")
    return join_lookup(
        file_stats_df, sandbox.scratch.store(table_stats_df), ["staging_table"], "left"
    ).selectExpr(
        "source_file",
        "status",
        "coalesce(rows_appended, 0) AS rows_appended",
        "staging_table",
        "table_is_new",
        "table_rows",
    )


ROUTE_AND_APPEND_SQL = f"""
WITH loads AS (
    SELECT source_file, count(*) AS kept, 'stg_' || arg_min(production_code, row_no) AS staging_table
    FROM {sql.cleaned_feed_sql("CD")} GROUP BY ALL),
earlier AS (SELECT staging_table, count(*) AS held FROM cd_staging GROUP BY ALL),
files AS (SELECT source_file, bool_or({sql.VALID_CODE}) AS coded FROM cd_feed GROUP BY ALL)
SELECT source_file,
       CASE WHEN NOT coded THEN 'no_valid_rows' WHEN kept IS NULL THEN 'empty_after_cleaning'
            ELSE 'loaded' END AS status,
       coalesce(kept, 0) AS rows_appended, staging_table, if(kept > 0, held IS NULL, NULL) AS table_is_new,
       (sum(kept) OVER (PARTITION BY staging_table) + coalesce(held, 0))::BIGINT AS table_rows
FROM files LEFT JOIN loads USING (source_file) LEFT JOIN earlier USING (staging_table)
"""
