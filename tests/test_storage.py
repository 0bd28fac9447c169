import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gaugeline import CD, CatalogTable, KeyedTable, StagingArea
from gaugeline.storage.commits import Commit, CommitLog, ConcurrentWriteError
from gaugeline.storage.scratch import Scratch, get_checkpoint_dir
from tests.builders import T1, T2, T3, make_df, make_cd_load
from tests.compare import collect_rows

ROW_SCHEMA = "id string, production_code string, value int"
CODES = ["CD001", "CD002", "CD003", "", "a/b=c"]


@pytest.mark.parametrize("partition_by", [None, "value", "NULL"])
def test_successive_upserts_match_dict_reference_model(spark, tmp_path, partition_by):
    rng, expected = random.Random(5), {}
    table = KeyedTable(spark, tmp_path, partition_by=partition_by)
    for step, batch_size in enumerate([15, 2, 0, 8, 30]):
        batch = [
            (f"id{key}", rng.choice(CODES), step)
            for key in rng.sample(range(30), batch_size)
        ]
        table.upsert(make_df(spark, batch, ROW_SCHEMA), ["value"])
        for key, code, value in batch:
            expected[key] = (key, expected.get(key, (key, code))[1], value)
        assert collect_rows(table.read()) == sorted(expected.values())


def test_first_upsert_rewrites_only_affected_partition(spark, tmp_path):
    df = make_df(
        spark, [(f"id{key}", f"CD00{key % 4}", 0) for key in range(20)], ROW_SCHEMA
    )
    table = KeyedTable(spark, tmp_path).create(df)
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*.parquet"))

    updates_df = df.where("production_code = 'CD001'").selectExpr(
        "id", "1 AS value", "'x' AS note"
    )
    table.upsert(updates_df, ["value", "note"])

    (new_file,) = set(tmp_path.rglob("*.parquet")) - files_before
    assert pq.read_metadata(new_file).num_rows == 5
    assert collect_rows(snapshot_df) == collect_rows(df)
    (unused_path,) = table.unused_paths()
    (unused_file,) = Path(unused_path.removeprefix("file:")).glob("*.parquet")
    unused_file.write_text("deliberately corrupted, to show that it is no longer read")
    assert (
        collect_rows(table.read(), "value", "note") == [(0, None)] * 15 + [(1, "x")] * 5
    )


def test_upsert_matches_row_with_edited_production_code(spark, tmp_path):
    table = KeyedTable(spark, tmp_path).create(
        make_df(spark, [("a", "CD009", 0), ("b", "CD002", 0)], ROW_SCHEMA)
    )
    table.upsert(make_df(spark, [("a", "CD001", 1)], ROW_SCHEMA), ["value"])
    assert collect_rows(table.read()) == [("a", "CD009", 1), ("b", "CD002", 0)]


def test_staging_commit_size_stays_bounded_across_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gaugeline.storage.staging._WRITES_PER_COMMIT", 2)
    staging = StagingArea(spark, tmp_path)
    timestamps = [T1, T3, T1, T2, T2]
    for timestamp in timestamps:
        staging.append({CD: make_cd_load(spark, [("U1", 1.0)], timestamp)})
    assert len(CommitLog(spark, tmp_path).latest().state["CD"]["writes"]) == 1
    assert collect_rows(staging.read_all([CD]), "append_no", "processing_ts") == list(
        enumerate(timestamps, 1)
    )
    assert collect_rows(staging.read(CD, since=T3), "processing_ts") == [(T3,)]
    assert [staging.appended_after(CD, append_no) for append_no in (2, 3, 5)] == [
        (5, T1),
        (5, T2),
        (5, None),
    ]
    assert staging.unused_paths() == []

    staging.rewrite(CD, lambda df: df.where("month(processing_ts) != 2"), since=T2)
    assert collect_rows(staging.read_all([CD]), "append_no", "processing_ts") == [
        (1, T1),
        (5, T1),
        (5, T3),
    ]
    assert len(staging.unused_paths()) == 4


def test_failed_upsert_preserves_existing_rows(spark, tmp_path):
    df = make_df(spark, [("a", "C1", 1), ("b", "C2", 2)], ROW_SCHEMA)
    table = KeyedTable(spark, tmp_path).create(df)
    failing_df = spark.range(9).selectExpr(
        "string(id) AS id", "int(IF(id = 8, raise_error('lost'), id)) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df, ["value"])
    assert collect_rows(table.read()) == collect_rows(df)


def test_reading_missing_table_or_creating_existing_table_raises(spark, tmp_path):
    table = KeyedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(make_df(spark, [], ROW_SCHEMA))
    with pytest.raises(FileExistsError):
        table.create(make_df(spark, [], ROW_SCHEMA))


def test_catalog_table_is_created_and_delegates_resolved_merge_to_table_format(spark):
    """Plain Parquet does not support MERGE, but Spark only reports this after resolving the whole statement."""
    table = CatalogTable(spark, "default.catalog_units", "parquet")
    df = make_df(spark, [("a", "C1", 1)], ROW_SCHEMA)
    table.upsert(df, ["value"])
    assert collect_rows(table.read()) == collect_rows(df)
    with pytest.raises(PySparkException, match="UNSUPPORTED_FEATURE.*MERGE INTO"):
        table.upsert(df, ["value"])
    with pytest.raises(PySparkException, match="UNSUPPORTED_FEATURE.*MERGE INTO"):
        table.replace(df, df)
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        table.upsert(df, ["absent"])


def test_commit_log_returns_latest_commit_at_each_version(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    for version in range(1, 20):
        log.commit({"number": version}, after=log.latest())
        assert log.latest() == Commit(version, {"number": version})


def test_commit_log_rejects_second_concurrent_writer(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    base_commit = log.latest()
    log.commit({"by": "first"}, after=base_commit)
    with pytest.raises(ConcurrentWriteError):
        log.commit({"by": "second"}, after=base_commit)
    assert log.latest().state == {"by": "first"}


def test_staging_append_rejects_schema_mismatch(spark, tmp_path):
    staging = StagingArea(spark, tmp_path)
    df = make_cd_load(spark, [("U1", 1.0)])
    staging.append({CD: df})
    with pytest.raises(ValueError, match="extra"):
        staging.append({CD: df.selectExpr("*", "1 AS extra")})
    assert staging.read(CD).count() == 1


def test_storage_paths_support_special_characters(spark, tmp_path):
    location = tmp_path / "plant [1] {a,b} 100%"
    df = make_cd_load(spark, [("U1", 1.0)])
    staging = StagingArea(spark, location / "staging")
    staging.append({CD: df})
    assert collect_rows(staging.read(CD), *df.columns) == collect_rows(df)
    assert collect_rows(
        KeyedTable(spark, location / "table", ["unit_id"]).create(df).read()
    ) == collect_rows(df)


def test_scratch_removes_only_its_own_directory(spark, scratch):
    other_result = scratch.store(spark.range(3))
    with Scratch(spark) as scoped_scratch:
        result = scoped_scratch.store(spark.range(5), total="sum(id)")
        assert (result.count, result.measured, scoped_scratch.exists()) == (
            5,
            {"total": 10},
            True,
        )
    assert not scoped_scratch.exists()
    assert other_result.rows.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session({}))
