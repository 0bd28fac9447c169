from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from gaugeline import (
    CD,
    CD_SHAPE,
    EF,
    EF_SHAPE,
    Database,
    DatabaseStaging,
    DatabaseTable,
    ingest_and_promote,
    promote,
    promote_header_named_tables,
)
from tests.builders import T1, T2, T3, make_landing_archive, make_csv, make_cd_load
from tests.compare import collect_rows

A = "column_a_stage_a"


def test_staging_can_use_header_names_as_column_names(spark, database):
    staging = DatabaseStaging(database, header_names=True)
    long_text = "\N{STRAIGHT RULER} " * 30_000
    staging.append({CD: make_cd_load(spark, [(long_text, 0.1 + 0.2)])})
    assert database.read("stg_CD001").columns == [*CD.header, "processing_ts"]
    assert collect_rows(staging.read(CD), "unit_id", A) == [(long_text, 0.1 + 0.2)]


def test_ingest_and_promote_with_database_staging_and_production(spark, database):
    files = {
        f"raw/{x}.csv": make_csv(f"EF001,P,1,test,{x},{x},{x}", header=EF.header)
        for x in (1, 5)
    }
    staging = DatabaseStaging(database, lineage=True)
    for timestamp in (T1, T2):
        result = ingest_and_promote(
            make_landing_archive(spark, files),
            staging,
            database,
            [EF],
            {EF: EF_SHAPE},
            timestamp,
        )
        assert collect_rows(
            result.tables[EF].read(), "unit_id", "comment", "test", "updated_at"
        ) == [("P1", None, 5.0, T1)]


def test_merge_preserves_nulls_whitespace_and_microseconds(spark, database):
    target = DatabaseTable(database, 'Units "A"')
    promote(
        make_cd_load(spark, [("kept", 1.0), ("U1", 1.0), (None, 1.0)]),
        target,
        CD_SHAPE,
        T1,
    )
    for timestamp in (T2, T3):
        promote(
            make_cd_load(spark, [("U1", None), ("U1 ", 1e-300), ("", 2.0)]),
            target,
            CD_SHAPE,
            timestamp,
        )
        assert set(collect_rows(target.read(), "unit_id", A, "updated_at")) == {
            ("kept", 1.0, T1),
            ("U1", None, T1),
            ("U1 ", 1e-300, T2),
            (None, 2.0, T1),
        }
    assert database.tables() == ['Units "A"']


def test_merge_rolls_back_on_constraint_violation(spark, database):
    target = DatabaseTable(database, "units")
    promote(make_cd_load(spark, [("U1", 1.0)]), target, CD_SHAPE)
    with database.transaction() as execute:
        execute(f'ALTER TABLE "units" ADD CHECK ("{A}" < 100)')
    with pytest.raises(Py4JJavaError):
        promote(
            make_cd_load(spark, [("U1", 2.0), ("U2", 2.0), ("U3", 500.0)]),
            target,
            CD_SHAPE,
        )
    assert collect_rows(target.read(), "unit_id", A) == [("U1", 1.0)]
    assert database.tables() == ["units"]


def test_failed_append_rolls_back_all_staging_tables(spark, database):
    with database.transaction() as execute:
        execute('CREATE TABLE "stg_CD002" ("unrelated" INT)')
    df = make_cd_load(spark, [("U1", 1.0)]).union(
        make_cd_load(spark, [("U2", 1.0)], code="CD002")
    )
    with pytest.raises(Py4JJavaError):
        DatabaseStaging(database).append({CD: df})
    assert database.tables() == ["stg_CD002"]


def test_task_retry_does_not_stage_duplicate_rows(spark, database, monkeypatch):
    original_load, attempts = Database._load, []

    def duplicate_first_load(self, df, *args):
        attempts.append(df)
        original_load(self, df.union(df) if len(attempts) == 1 else df, *args)

    monkeypatch.setattr(Database, "_load", duplicate_first_load)
    DatabaseStaging(database).append({CD: make_cd_load(spark, [("U1", 1.0)])})
    assert (len(attempts), database.read("stg_CD001").count()) == (2, 1)
    assert database.tables() == ["ingest_appends", "stg_CD001"]


def test_append_raises_on_connection_error(spark, database):
    unreachable_staging = DatabaseStaging(Database(spark, database.url + "absent"))
    with pytest.raises(Py4JJavaError, match="not found"):
        unreachable_staging.append({CD: make_cd_load(spark, [("U1", 1.0)])})


def test_merge_evaluates_source_once(spark, database):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        return batches

    df = spark.range(3, numPartitions=1).selectExpr("string(id) AS id")
    DatabaseTable(database, "units").upsert(
        df.mapInArrow(count_evaluations, df.schema), []
    )
    assert evaluation_count.value == 1


@pytest.mark.parametrize("lineage", [True, False])
def test_large_staging_table_is_read_in_multiple_partitions(spark, database, lineage):
    staging = DatabaseStaging(replace(database, task_rows=10), lineage)
    readings = [(f"U{i}", 1.0) for i in range(10)]
    df = (
        make_cd_load(spark, readings, T1)
        .union(make_cd_load(spark, readings, T2))
        .union(make_cd_load(spark, readings, T3))
    )
    staging.append({CD: df.union(make_cd_load(spark, readings[:2], code="CD002"))})
    partitions_df = staging.read(CD).selectExpr(
        "staging_table", "spark_partition_id() AS task"
    )
    partition_sizes = collect_rows(
        partitions_df.groupBy("staging_table", "task").count(), "staging_table", "count"
    )
    assert [table for table, _ in partition_sizes] == ["stg_CD001"] * 3 + ["stg_CD002"]
    assert sum(size for _, size in partition_sizes) == 32


def test_promote_header_named_tables_requires_existing_target(spark, database):
    DatabaseStaging(database, header_names=True).append(
        {CD: make_cd_load(spark, [("U1", 1.0)])}
    )
    with pytest.raises(LookupError, match="plant.units"):
        promote_header_named_tables(database, ["stg_CD001"], CD, "plant.units")
