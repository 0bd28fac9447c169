"""Queries that feed the streaming jobs in several batches, restarting them after each batch."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.families import CD, EF, Family
from gaugeline.operators.shape import STANDARD_SHAPES
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.ingest import STAGED_COLUMNS
from gaugeline.queries.rehearsal import RUN_TIMESTAMP, Sandbox
from gaugeline.streaming import monitors
from gaugeline.streaming.ingest import clean_stream, watch_landing
from gaugeline.streaming.promote import promote_stream
from gaugeline.streaming.replay import replay

_DELIVERY_BOUNDS = (None, datetime(2025, 2, 1), datetime(2025, 3, 1), None)


def _run_streaming_merge(sandbox: Sandbox, family: Family) -> DataFrame:
    target = sandbox.production_copy(family)
    shape = STANDARD_SHAPES[family]
    replay(
        [sandbox.snapshot.staged(family)],
        lambda staged_df: promote_stream(
            staged_df, target, shape, sandbox.progress, RUN_TIMESTAMP
        ),
    )
    return target.read()


def stream_ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files continuously as they land, with exactly-once processing across restarts."""
    sandbox = Sandbox(spark, data_dir)
    registry = sandbox.snapshot.registry()
    staging = sandbox.staging_area()
    for since, before in pairwise(_DELIVERY_BOUNDS):
        folder = (
            sandbox.snapshot.landing().modified(since, before).restore(sandbox.landing)
        )
        watch_landing(folder, staging, sandbox.progress, registry).awaitTermination()
    return staging.read_all(registry).selectExpr(*STAGED_COLUMNS)


def stream_merge_cd_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the unit production table without letting late-arriving rows overwrite newer ones."""
    return _run_streaming_merge(Sandbox(spark, data_dir), CD)


STREAM_MERGE_CD_UNITS_SQL = sql.cd_merge_sql()


def stream_merge_ef_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-label averages up to date, even when one load spans several micro-batches."""
    return _run_streaming_merge(Sandbox(spark, data_dir), EF)


STREAM_MERGE_EF_PIVOT_SQL = sql.ef_merge_sql()


def stream_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate streaming EF rows, regardless of how far apart duplicates arrive."""
    sandbox = Sandbox(spark, data_dir)
    output_path = sandbox.scratch / "clean"
    replay(
        [sandbox.snapshot.feed(EF)],
        lambda feed_df: clean_stream(feed_df, EF, output_path, sandbox.progress),
    )
    return spark.read.schema(f"source_file string, {EF.data_schema}").parquet(
        str(output_path)
    )


STREAM_CLEAN_ROWS_SQL = (
    f"SELECT * EXCLUDE (row_no, processing_ts) FROM {sql.cleaned_feed_sql('EF')}"
)


def stream_hourly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming EF rows by hour and code: total rows, incomplete rows, and mean and max reading."""
    sandbox = Sandbox(spark, data_dir)
    table = monitors.hourly_table(spark, sandbox.scratch / "hourly")
    replay(
        [sandbox.snapshot.feed(EF)],
        lambda feed_df: monitors.upsert_summary_stream(
            monitors.hourly_measures(feed_df, EF), table, sandbox.progress
        ),
    )
    return table.read()


STREAM_HOURLY_MEASURES_SQL = f"""
SELECT if({sql.VALID_CODE}, production_code, 'invalid') AS code_group,
       date_trunc('hour', arrived_at) AS hour_start, count(*) AS rows_read,
       count(*) FILTER (NOT {sql.not_null_sql("EF")}) AS incomplete_rows,
       avg({sql.ROW_MEAN}) FILTER {sql.not_null_sql("EF")} AS mean_reading,
       max({sql.ROW_MEAN}) FILTER {sql.not_null_sql("EF")} AS max_reading
FROM ef_feed GROUP BY ALL
"""


def stream_unit_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track units across the three family streams and report when each had been measured in all three."""
    sandbox = Sandbox(spark, data_dir)
    staged_by_family = sandbox.snapshot.all_staged()
    table = monitors.completion_table(spark, sandbox.scratch / "completion")

    def start_query(*streams: DataFrame) -> StreamingQuery:
        summary_df = monitors.unit_completion(dict(zip(staged_by_family, streams)))
        return monitors.upsert_summary_stream(summary_df, table, sandbox.progress)

    replay(list(staged_by_family.values()), start_query)
    return table.read()


STREAM_UNIT_COMPLETION_SQL = f"""
SELECT unit AS unit_id, min(processing_ts) FILTER (family = 'AB') AS ab_first_at,
       min(processing_ts) FILTER (family = 'CD') AS cd_first_at,
       min(processing_ts) FILTER (family = 'EF') AS ef_first_at,
       if(count(DISTINCT family) = 3, greatest(ab_first_at, cd_first_at, ef_first_at), NULL) AS completed_at
FROM (SELECT *, coalesce(unit_id, parent_id || child_position) AS unit FROM {sql.union_families_sql("staging")})
WHERE unit IS NOT NULL GROUP BY unit
"""
