from datetime import UTC, datetime, timedelta, timezone

import pytest

from gaugeline import clean_rows
from gaugeline.operators.clean import keep_valid_codes, add_processing_ts
from gaugeline.operators.route import route_files
from tests.builders import T1, make_df
from tests.compare import collect_rows

FEED_SCHEMA = "source_file string, row_no bigint, production_code string, note string"


def test_code_validation_checks_format_only(spark):
    codes = [
        "AB001",
        "ZZ999",
        "BAD",
        "A1234",
        "ab001",
        " AB001",
        "AB001\n",
        "AB００１",
        "AB0011",
        "",
        None,
    ]
    df = make_df(spark, [(code,) for code in codes], "`Production Code` string")
    assert collect_rows(keep_valid_codes(df, "Production Code")) == [
        ("AB001",),
        ("ZZ999",),
    ]


@pytest.mark.parametrize("step", [keep_valid_codes, clean_rows])
def test_missing_code_column_raises(spark, step):
    with pytest.raises(ValueError, match="production_code"):
        step(make_df(spark, [(1,)], "A bigint"))


def test_table_without_lineage_columns_is_cleaned_as_one_file(spark):
    rows = [
        (1.0, "AB001"),
        (1.0, "CD001"),
        (2.0, "EF002"),
        (None, "AB003"),
        (1.0, "AB001"),
    ]
    cleaned_df = clean_rows(
        make_df(spark, rows, "`a.b` double, `Production Code` string"),
        T1,
        "Production Code",
    )
    assert collect_rows(cleaned_df) == [(*row, T1) for row in rows[:3]]


def test_cleaning_deduplicates_per_file_and_is_idempotent(spark):
    rows = [
        ("a", 3, "AB001", ""),
        ("a", 2, "AB001", ""),
        ("a", 4, "AB001", " "),
        ("b", 9, "AB001", ""),
    ]
    cleaned_df = clean_rows(
        make_df(spark, [*rows, ("a", 1, "AB001", None)], FEED_SCHEMA), T1
    )
    assert collect_rows(cleaned_df, "source_file", "row_no") == [
        ("a", 2),
        ("a", 4),
        ("b", 9),
    ]
    assert collect_rows(clean_rows(cleaned_df, T1)) == collect_rows(cleaned_df)


def test_file_is_routed_by_first_row_after_cleaning(spark):
    rows = [
        ("a", 3, "CD003", "x"),
        ("a", 1, "CD001", None),
        ("a", 2, "ZZ002", "x"),
        ("b", 1, "CD001", None),
        ("c", 1, "cd001", "x"),
    ]
    assert collect_rows(route_files(make_df(spark, rows, FEED_SCHEMA))) == [
        ("a", "loaded", "stg_ZZ002", 3, 3),
        ("b", "empty_after_cleaning", None, 1, 1),
        ("c", "no_valid_rows", None, 1, 0),
    ]


def test_processing_ts_is_utc_and_constant_across_rows(spark):
    tz_aware_ts = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert collect_rows(
        add_processing_ts(spark.range(1), tz_aware_ts), "processing_ts"
    ) == [(datetime(2025, 1, 1),)]
    ((processing_ts,),) = set(
        collect_rows(add_processing_ts(spark.range(50)), "processing_ts")
    )
    assert abs(processing_ts.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )
