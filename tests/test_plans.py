"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from gaugeline import CD, StagingArea
from gaugeline.queries import catalog
from tests.builders import make_csv, make_landing_folder, make_cd_load


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def make_valid_files(num_files, records_per_file=1):
    lines = [f"CD001,U{i},1,2,3,4" for i in range(records_per_file)]
    return {f"raw/{i % 40}/{i}.csv": make_csv(*lines) for i in range(num_files)}


def test_large_file_is_parsed_in_parallel_and_not_broadcast(spark, tmp_path, scratch):
    chunks_df = (
        make_landing_folder(
            spark, tmp_path, make_valid_files(1, 5000), piece_bytes=2000
        )
        .read(scratch)
        .pieces()
    )
    partition_sizes_df = (
        chunks_df.selectExpr("spark_partition_id() AS task", "size(records) AS records")
        .groupBy("task")
        .sum("records")
    )
    assert len(partition_sizes_df.collect()) >= min(
        40, spark.sparkContext.defaultParallelism
    )
    assert (
        "records" not in get_physical_plan(chunks_df).partition("BroadcastExchange")[2]
    )


def test_staging_table_filter_prunes_partitions(spark, tmp_path):
    staging = StagingArea(spark, tmp_path)
    staging.append({CD: make_cd_load(spark, [("U1", 1.0)])})
    assert re.search(
        r"PartitionFilters: \[[^\]]*stg_CD002",
        get_physical_plan(staging.read(CD, ["stg_CD002"])),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_projection", 0),
        ("valid_code_filter", 0),
        ("clean_file_rows", 1),
        ("conditional_avg_pivot", 1),
        ("approx_measure_quantiles", 1),
        ("production_key_audit", 1),
        ("keyed_upsert", 3),
    ],
)
def test_core_queries_avoid_python_udfs_windows_and_extra_shuffles(
    spark, sample_snapshot, name, shuffles
):
    df = catalog()[name](spark, sample_snapshot)
    assert count_shuffles(df) == shuffles
    assert not re.search(
        "Python|Arrow|Window|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(df),
    )


def test_landing_backlog_does_not_read_body_column(spark, sample_snapshot):
    assert "body" not in get_physical_plan(
        catalog()["landing_backlog"](spark, sample_snapshot)
    )


@pytest.mark.parametrize(
    ("name", "tables"), [("daily_feed_quality", 3), ("load_lineage", 1)]
)
def test_audits_scan_each_table_once(spark, sample_snapshot, name, tables):
    df = catalog()[name](spark, sample_snapshot)
    df.collect()
    assert (
        get_physical_plan(df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet")
        == tables
    )
