import hashlib
from dataclasses import replace
from datetime import datetime

import pytest

from gaugeline import (
    AB,
    AB_SHAPE,
    CD,
    CD_SHAPE,
    EF,
    EF_SHAPE,
    DatabaseStaging,
    DatabaseTable,
    KeyedTable,
    StagingArea,
    promote,
    promote_all,
    promote_by_month,
    promote_new_rows,
    promote_strictly,
    withdraw,
)
from gaugeline.functions.sql import union_all
from gaugeline.operators.upsert import upsert
from gaugeline.plans.compact import deduplicate_staged_rows, compact_staging
from gaugeline.plans.promote import (
    DuplicateIdError,
    get_production_table,
    select_latest_candidates,
)
from gaugeline.queries.rehearsal import SimulatedFailure, stop
from tests.builders import T1, T2, T3, make_df, load, make_cd_load
from tests.compare import collect_rows

A = "column_a_stage_a"


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "target")


def test_later_load_overwrites_all_averages_and_preserves_insert_timestamp(
    spark, target
):
    first_load = [
        ("EF001", "P1", "C1", "Comment", 1.0, 2.0, 3.0),
        ("EF001", "P1", "C1", "Comment", 3.0, 4.0, 5.0),
        ("EF001", "P1", "C1", "test", 6.0, 6.0, 6.0),
        ("EF001", "P1", "C2", "TEST", 9.0, 9.0, 9.0),
    ]
    second_load = [
        ("EF001", "P1", "C1", "This is not Real", 7.0, 8.0, 9.0),
        ("EF001", "P2", "C1", "test", 0.0, 0.0, 3.0),
    ]
    columns = ("unit_id", *EF_SHAPE.values, "updated_at")

    promote(load(spark, EF, first_load), target, EF_SHAPE, T1)
    assert collect_rows(target.read(), *columns) == [
        ("P1C1", 3.0, 6.0, None, T1),
        ("P1C2", None, None, None, T1),
    ]

    for timestamp in (T2, T3):
        promote(load(spark, EF, second_load), target, EF_SHAPE, timestamp)
        assert collect_rows(target.read(), *columns) == [
            ("P1C1", None, None, 8.0, T1),
            ("P1C2", None, None, None, T1),
            ("P2C1", None, 1.0, None, T2),
        ]


def test_averages_are_computed_per_file_within_a_run(spark):
    first_df, second_df = (
        load(spark, EF, [("EF001", "P", "1", "test", *[value] * 3)], T1, f"{value}.csv")
        for value in (1.0, 5.0)
    )
    assert collect_rows(
        select_latest_candidates(EF_SHAPE(first_df.union(second_df))), "test"
    ) == [(5.0,)]


def test_ids_are_hashed_before_truncation(spark):
    long_ids = ["U" * 25 + suffix for suffix in "12"]
    actual = collect_rows(
        CD_SHAPE.project(make_cd_load(spark, [(unit, 1.0) for unit in long_ids])),
        "id",
        "unit_id",
    )
    assert actual == sorted(
        (hashlib.md5(f"CD001{unit}".encode()).hexdigest(), "U" * 25)
        for unit in long_ids
    )


def test_key_includes_operator_and_unit_id_is_not_truncated(spark):
    staged_df = load(
        spark,
        AB,
        [("AB001", "P1", "ABCDEFG", operator, 1.0, 2.0) for operator in ("O1", "O2")],
    )
    latest_df = select_latest_candidates(AB_SHAPE(staged_df))
    assert (
        collect_rows(latest_df, "child_position", "unit_id")
        == [("ABCDE", "P1ABCDEFG")] * 2
    )
    assert "column_b_stage_a" not in latest_df.columns


@pytest.mark.parametrize(
    ("separator", "parents"), [("", ["P11"]), ("\x1f", ["P1", "P11"])]
)
def test_concatenated_keys_collide_unless_separator_is_set(spark, separator, parents):
    staged_df = load(
        spark,
        EF,
        [
            ("EF001", *key, "test", 1.0, 1.0, 1.0)
            for key in (("P1", "11"), ("P11", "1"))
        ],
    )
    shape = replace(EF_SHAPE, separator=separator)
    assert collect_rows(select_latest_candidates(shape(staged_df)), "parent_id") == [
        (parent,) for parent in parents
    ]


def test_duplicate_id_keeps_latest_row_or_raises(spark, target):
    staged_df = make_cd_load(spark, [("U1", 2.0), ("U1", 1.0)])
    with pytest.raises(DuplicateIdError):
        promote(staged_df, target, CD_SHAPE, on_duplicate="error")
    assert not target.exists()
    promote(staged_df, target, CD_SHAPE)
    assert collect_rows(target.read(), A) == [(1.0,)]


def test_upsert_overwrites_only_specified_columns_even_with_null(spark):
    common_schema = "id string, t string, v double"
    existing_df = make_df(
        spark,
        [("kept", "x", 1.0, "own"), ("met", "x", 1.0, "own")],
        f"{common_schema}, o string",
    )
    incoming_df = make_df(
        spark, [("met", "y", None, 7), ("new", "y", 2.0, 8)], f"{common_schema}, n int"
    )
    assert collect_rows(upsert(existing_df, incoming_df, ["v", "n"])) == [
        ("kept", "x", 1.0, "own", None),
        ("met", "x", None, "own", 7),
        ("new", "y", 2.0, None, 8),
    ]
    with pytest.raises(ValueError, match="no columns"):
        upsert(existing_df, incoming_df, ["o"])


def test_promote_all_filters_by_staging_table_or_timestamp(spark, tmp_path):
    staging = StagingArea(spark, tmp_path / "staging")
    staging.append({CD: make_cd_load(spark, [("old", 1.0)], T1, code="CD001")})
    staging.append(
        {
            CD: make_cd_load(spark, [("early", 1.0)], T1, code="CD002").union(
                make_cd_load(spark, [("new", 1.0)], T2)
            )
        }
    )

    filtered_by_table = promote_all(
        staging, tmp_path / "named", {CD: CD_SHAPE}, tables=["stg_CD002"]
    )
    filtered_by_time = promote_all(
        staging, tmp_path / "recent", {CD: CD_SHAPE}, since=T2
    )

    assert collect_rows(filtered_by_table[CD].read(), "unit_id") == [("early",)]
    assert collect_rows(filtered_by_time[CD].read(), "unit_id") == [("new",)]
    assert len(staging.read(CD, since=T2).inputFiles()) < len(
        staging.read(CD).inputFiles()
    )


def test_new_rows_are_promoted_once_and_retried_after_failure(spark, tmp_path):
    staging = StagingArea(spark, tmp_path / "staging")
    paths = (tmp_path / "production", tmp_path / "progress")
    assert not promote_new_rows(staging, *paths, {CD: CD_SHAPE})
    staging.append({CD: make_cd_load(spark, [("U1", 1.0), ("U2", 1.0)], T1)})
    assert promote_new_rows(staging, *paths, {CD: CD_SHAPE})
    staging.append({CD: make_cd_load(spark, [("U2", 2.0)], T2)})
    with pytest.raises(SimulatedFailure):
        promote_new_rows(staging, *paths, {CD: stop})

    assert promote_new_rows(staging, *paths, {CD: CD_SHAPE})
    assert not promote_new_rows(staging, *paths, {CD: CD_SHAPE})
    assert collect_rows(
        get_production_table(spark, paths[0], CD).read(), "unit_id", A
    ) == [("U1", 1.0), ("U2", 2.0)]


@pytest.mark.parametrize("in_database", [False, True])
def test_late_appends_are_promoted_without_overwriting_newer_rows(
    spark, tmp_path, database, in_database
):
    staging = (
        DatabaseStaging(database, lineage=True)
        if in_database
        else StagingArea(spark, tmp_path / "staging")
    )
    paths = (tmp_path / "production", tmp_path / "progress")
    for timestamp, readings in [
        (T2, [("U1", 2.0)]),
        (T2, [("U2", 2.0)]),
        (T1, [("U1", 1.0), ("U3", 1.0)]),
    ]:
        staging.append({CD: make_cd_load(spark, readings, timestamp)})
        assert promote_new_rows(staging, *paths, {CD: CD_SHAPE})
    assert not promote_new_rows(staging, *paths, {CD: CD_SHAPE})
    promoted_df = get_production_table(spark, paths[0], CD).read()
    assert collect_rows(promoted_df, "unit_id", A) == [
        ("U1", 2.0),
        ("U2", 2.0),
        ("U3", 1.0),
    ]


@pytest.mark.parametrize("in_database", [False, True])
def test_withdraw_rolls_back_load_and_recovers_from_failure(
    spark, tmp_path, database, in_database
):
    target = (
        DatabaseTable(database, "units")
        if in_database
        else KeyedTable(spark, tmp_path / "units")
    )
    promote(
        make_cd_load(spark, [("restored", 0.0), ("untouched", 0.0)]),
        target,
        CD_SHAPE,
        T1,
    )
    backup_df = spark.createDataFrame(target.read().toArrow(), target.read().schema)
    bad_load_df = make_cd_load(
        spark,
        [
            (unit, 9.0)
            for unit in ("kept", "replaced", "restored", "deleted", "deleted")
        ],
        T2,
    )
    staging = StagingArea(spark, tmp_path / "staging")
    staging.append(
        {
            CD: union_all(
                [
                    make_cd_load(spark, [("replaced", 1.0)], T1),
                    bad_load_df,
                    make_cd_load(spark, [("kept", 3.0)], T3),
                ]
            )
        }
    )
    promote(staging.read(CD), target, CD_SHAPE, T3)

    with pytest.raises(SimulatedFailure):
        withdraw(
            StagingArea(spark, tmp_path / "staging", stop),
            CD,
            CD_SHAPE,
            target,
            backup_df,
            bad_load_df,
        )
    first_report, second_report = (
        withdraw(staging, CD, CD_SHAPE, target, backup_df, bad_load_df)
        for _ in range(2)
    )

    assert collect_rows(first_report, "action", "withdrawn_rows") == [
        ("deleted", 2),
        ("kept", 1),
        ("replaced", 1),
        ("restored", 1),
    ]
    assert collect_rows(second_report, "action", "withdrawn_rows") == [("kept", 0)] * 2
    assert collect_rows(staging.read(CD), "unit_id") == [("kept",), ("replaced",)]
    assert collect_rows(target.read(), "unit_id", A, "updated_at") == [
        ("kept", 3.0, T3),
        ("replaced", 1.0, T3),
        ("restored", 0.0, T1),
        ("untouched", 0.0, T1),
    ]


@pytest.mark.parametrize("stop_month", [1, 2, 3])
def test_monthly_promotion_resumes_from_failed_month(
    spark, tmp_path, target, stop_month
):
    staged_df = make_cd_load(spark, [("U1", 1.0)], T1).union(
        make_cd_load(spark, [("U1", 2.0), ("U2", 2.0)], T2)
    )
    staged_df = staged_df.union(make_cd_load(spark, [("U2", None)], T3))

    def inject_failure(month):
        if month.month == stop_month:
            stop()

    with pytest.raises(SimulatedFailure):
        promote_by_month(
            staged_df,
            target,
            CD_SHAPE,
            tmp_path / "progress",
            after_merge=inject_failure,
        )
    resumed_months = promote_by_month(
        staged_df, target, CD_SHAPE, tmp_path / "progress"
    )

    assert [month.month for month in resumed_months] == list(range(stop_month, 4))
    assert promote_by_month(staged_df, target, CD_SHAPE, tmp_path / "progress") == []
    expected = [("U1", 2.0, datetime(2025, 2, 1)), ("U2", None, datetime(2025, 3, 1))]
    assert collect_rows(target.read(), "unit_id", A, "updated_at") == expected


def test_month_with_late_rows_is_reprocessed_with_subsequent_months(
    spark, tmp_path, target
):
    staged_df = make_cd_load(spark, [("U1", 1.0)], T1).union(
        make_cd_load(spark, [("U1", 2.0)], T2)
    )
    promote_by_month(staged_df, target, CD_SHAPE, tmp_path / "progress")
    late_df = make_cd_load(spark, [("U2", 5.0)], T1, "raw/late.csv")
    assert (
        len(
            promote_by_month(
                staged_df.union(late_df), target, CD_SHAPE, tmp_path / "progress"
            )
        )
        == 2
    )
    assert collect_rows(target.read(), "unit_id", A) == [("U1", 2.0), ("U2", 5.0)]


def test_months_are_promoted_in_order_across_year_boundary(spark, tmp_path, target):
    months = [datetime(2024, month, 1) for month in range(7, 13)] + [
        datetime(2025, 1, 1)
    ]
    staged_df = union_all(
        make_cd_load(spark, [("all", float(i)), (f"U{i}", 0.0)], month)
        for i, month in enumerate(months)
    )
    assert (
        promote_by_month(staged_df, target, CD_SHAPE, tmp_path / "progress") == months
    )
    timestamps = [*months[1:], datetime(2025, 2, 1)]
    expected = [
        *((f"U{i}", 0.0, timestamp) for i, timestamp in enumerate(timestamps)),
        ("all", 6.0, timestamps[0]),
    ]
    assert collect_rows(target.read(), "unit_id", A, "updated_at") == expected


def test_strict_promotion_skips_staging_tables_with_conflicts(spark, tmp_path, target):
    promote(make_cd_load(spark, [("U1", 0.0)]), target, CD_SHAPE)
    conflicting_df = make_cd_load(spark, [("U1", 1.0), ("U1", 1.0), ("U2", 1.0)])
    valid_df = make_cd_load(spark, [("U3", 3.0)], source_file="raw/b.csv", code="CD002")

    conflict_report = promote_strictly(
        conflicting_df.union(valid_df), target, CD_SHAPE, tmp_path / "conflicts"
    )

    assert collect_rows(conflict_report.drop("id")) == [("stg_CD001", 2, 1, 1, True)]
    assert collect_rows(target.read(), "unit_id", A) == [("U1", 0.0), ("U3", 3.0)]


def test_compaction_recovers_from_failure_and_can_rerun_after_appends(spark, tmp_path):
    staging = StagingArea(spark, tmp_path)
    staging.append(
        {
            CD: make_cd_load(spark, [("U1", 1.0)], T1).union(
                make_cd_load(spark, [("U1", 1.0)], T2)
            )
        }
    )
    with pytest.raises(SimulatedFailure):
        compact_staging(StagingArea(spark, tmp_path, before_commit=stop), CD)
    assert staging.read(CD).count() == 2

    compact_staging(staging, CD)
    staging.append({CD: make_cd_load(spark, [("U1", 1.0)], T3)})
    compact_staging(staging, CD)
    assert collect_rows(
        staging.read(CD), "first_processing_ts", "processing_ts", "copies"
    ) == [(T1, T3, 3)]


def test_compaction_can_preserve_average_weights(spark):
    rows = [("EF001", "P", "1", "test", *[value] * 3) for value in (1.0, 4.0)]
    latest_df = load(spark, EF, rows, T2)
    staged_df = (
        load(spark, EF, rows, T1).union(latest_df).union(latest_df.where("row_no = 1"))
    )
    compacted_df = deduplicate_staged_rows(staged_df, keep_weights=True)
    assert collect_rows(compacted_df, "row_no", "copies") == [(1, 0), (1, 3), (2, 2)]
    assert collect_rows(select_latest_candidates(EF_SHAPE(compacted_df)), "test") == [
        (2.0,)
    ]


def test_monthly_promotion_writes_merged_table_without_extra_shuffle(
    spark, tmp_path, written_plans
):
    target = get_production_table(spark, tmp_path, CD)
    staged_df = union_all(
        make_cd_load(spark, [("U1", value)], timestamp)
        for value, timestamp in [(1.0, T1), (2.0, T2), (3.0, T3)]
    )
    promote_by_month(staged_df, target, CD_SHAPE, tmp_path / "progress")
    assert [
        plan.count("Exchange ")
        for path, plan in written_plans.items()
        if "/_write=" in path
    ][1:] == [2, 2]
    assert collect_rows(target.read(), A, "updated_at") == [(3.0, datetime(2025, 2, 1))]
