"""Tests that ingestion skips redundant per-file and per-field work without changing results."""

from unittest.mock import Mock

import pyarrow as pa
from pyarrow import fs

from gaugeline.functions.values import is_number, to_number
from gaugeline.sources import object_tasks


def test_write_objects_creates_each_directory_once(tmp_path, monkeypatch):
    mock_fs = Mock(wraps=fs.LocalFileSystem())
    monkeypatch.setattr(object_tasks, "_open", lambda root: (mock_fs, root))
    keys = [f"raw/{i % 2}/{i}.csv" for i in range(10)]
    batch = pa.record_batch(
        {"source_file": keys, "body": [key.encode() for key in keys]}
    )

    list(
        object_tasks.write_objects(
            [batch], pa.schema({"source_file": pa.string()}), str(tmp_path)
        )
    )

    assert mock_fs.create_dir.call_count == 2
    assert [(tmp_path / key).read_text() for key in keys] == keys


def test_is_number_skips_cast_only_for_short_plain_decimals(spark):
    expr_without_cast = is_number("text").replace(
        "try_cast(text AS DOUBLE)", "double(NULL)"
    )
    df = spark.createDataFrame(
        [("89.233",), ("-7",), ("1e3",), ("9" * 400,)], "text string"
    )
    assert [
        is_numeric for (is_numeric,) in df.selectExpr(expr_without_cast).collect()
    ] == [True, True, None, None]


def test_to_number_parses_short_and_long_values_consistently(spark):
    valid = {
        "1": 1.0,
        "-1.": -1.0,
        "007.50": 7.5,
        " +.5 ": 0.5,
        "1e3": 1000.0,
        "9" * 40: 1e40,
        "9" * 41: 1e41,
    }
    invalid = dict.fromkeys(
        ["9" * 400, "1e999", "1d", "1\n", "1.2.3", "-", ".", "", "inf", None]
    )
    df = spark.createDataFrame([(text,) for text in valid | invalid], "text string")
    assert dict(df.selectExpr("text", to_number("text")).collect()) == valid | invalid
