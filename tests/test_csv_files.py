"""Tests for CSV parsing against a character-by-character reference parser and pandas."""

import io
import random

import pandas as pd
import pytest

from gaugeline.functions.csv_text import MISSING_TOKENS
from gaugeline.functions.values import to_number
from gaugeline.plans.scan import UnreadableFileError, read_table, scan_files
from tests.builders import make_landing_archive, make_csv, make_landing_folder, make_df
from tests.compare import assert_same_rows, collect_rows


def reference_parse_csv(body):
    """Return a file's records as lists of fields, or None if it is unreadable."""
    try:
        text = body.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    records = []
    fields = [""]
    state = "start"
    is_blank = True
    for char in text + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char in "\r\n":
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        elif char == ",":
            fields = [*fields, ""]
            state = "start"
            is_blank = False
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state, is_blank = "quoted", False
        else:
            fields[-1] += char
            state = "plain"
            is_blank = is_blank and char in " \t"
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    return records


def test_parsing_matches_pandas_for_valid_files(spark, scratch):
    files = {
        "raw/plain.csv": b"Production Code,Unit ID\nAB001,123",
        "raw/quotes.csv": b'a,b\n"x,y","say ""hi"""\n"two\r\nlines"after,3" gap\n',
        "raw/spacing.csv": b"\xef\xbb\xbfa,b\r\n\r\n 1 ,\t2\r\n  \r\nshort\r\n",
        "raw/missing.csv": "a,b\n".encode()
        + "".join(f'{token},"{token}"\n' for token in MISSING_TOKENS).encode(),
        "raw/near_missing.csv": b"a,b\nna, NA\nNAN,none\n",
    }
    expected = [
        (
            key,
            i + 1,
            list(pandas_df.columns),
            [None if pd.isna(field) else field for field in fields],
        )
        for key, body in files.items()
        for pandas_df in [pd.read_csv(io.BytesIO(body), dtype=str)]
        for i, fields in enumerate(pandas_df.to_numpy())
    ]
    assert_same_rows(
        scan_files(make_landing_archive(spark, files), scratch).records.collect(),
        expected,
    )


def test_read_table_infers_schema_and_requires_common_header(spark, tmp_path, scratch):
    header = ["Production Code", "Unit ID", "Width", "Checked", "Day"]
    files = {
        "raw/a1.csv": make_csv("AB001,123,1,true,2025-01-01", header=header),
        "raw/a2.csv": make_csv("AB001,007,NA,FALSE,2025-01-02", header=header),
        "raw/b.csv": make_csv(),
    }
    df = read_table(
        make_landing_folder(spark, tmp_path, files, prefix="raw/a"), scratch
    ).drop("source_file", "row_no")
    assert df.dtypes == list(
        zip(header, ["string", "bigint", "double", "boolean", "string"])
    )
    assert collect_rows(df) == [
        ("AB001", 123, 1.0, True, "2025-01-01"),
        ("AB001", 7, None, False, "2025-01-02"),
    ]
    with pytest.raises(ValueError, match="one common header"):
        read_table(make_landing_archive(spark, files), scratch)


def test_field_spanning_multiple_chunks_is_parsed_intact(spark, tmp_path, scratch):
    field = 'line, with "quotes"\r\n' * 50_000
    body = 'a,b\n1,"' + field.replace('"', '""') + '"\n2,end\n'
    landing = make_landing_folder(
        spark, tmp_path, {"raw/long.csv": body.encode()}, piece_bytes=100_000
    )
    assert collect_rows(scan_files(landing, scratch).records, "row_no", "fields") == [
        (1, ["1", field]),
        (2, ["2", "end"]),
    ]


def test_scan_reports_error_reason_for_each_unreadable_file(spark, scratch):
    # Synthetic files, deliberately corrupted.
    files = {
        "raw/1.csv": None,
        "raw/2.csv": b"\xff",
        "raw/3.csv": b"",
        "raw/4.csv": b'a\n"b',
        "raw/5.csv": b"a\nb,",
    }
    assert [
        error
        for _, error in collect_rows(
            scan_files(make_landing_archive(spark, files), scratch).unreadable
        )
    ] == [
        "cannot be fetched",
        "is not UTF-8",
        "has no record",
        "leaves a quote open",
        "has a record wider than its header",
    ]


def test_strict_scan_raises_on_missing_file(spark, tmp_path, scratch):
    inventory_df = make_df(spark, [("raw/gone.csv",)], "source_file string")
    landing = make_landing_folder(
        spark, tmp_path, {"raw/a.csv": make_csv("CD001")}, announced=inventory_df
    )
    with pytest.raises(UnreadableFileError, match="raw/gone.csv cannot be fetched"):
        scan_files(landing, scratch, strict=True)


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "007": 7.0,
        "1E-2": 0.01,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "-",
        "1e",
        "e1",
        "1d",
        "1f",
        "0x1p3",
        "inf",
        "Infinity",
        "1e999",
        "1_0",
        "１",
        "\t1",
        "1\n",
    ]
    df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text string")
    assert dict(
        df.selectExpr("text", to_number("text")).collect()
    ) == valid | dict.fromkeys(invalid)
