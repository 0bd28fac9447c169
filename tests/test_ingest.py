import random
from dataclasses import replace

import pytest

from gaugeline import (
    AB,
    CD,
    StagingArea,
    ingest_and_promote,
)
from gaugeline.queries.rehearsal import stop
from tests.builders import T1, T2, make_landing_archive, make_csv
from tests.compare import collect_rows

VALID_RECORD = "CD001,U1,1,2,3,4"

# Synthetic files, some deliberately corrupted: (body, expected status, staging table, row count).
CASES = {
    "clean": (make_csv(VALID_RECORD), "loaded", "stg_CD001", 1),
    "clean again": (make_csv(VALID_RECORD), "loaded", "stg_CD001", 1),
    "no bytes": (b"", "read_error", None, 0),
    "bad byte": (make_csv(VALID_RECORD) + b"\xff", "read_error", None, 0),
    "open quote": (make_csv(VALID_RECORD, 'CD001,"U2'), "read_error", None, 0),
    "wide first row": (make_csv(VALID_RECORD + ",5"), "read_error", None, 0),
    "misspelt": (
        make_csv(VALID_RECORD, header=["production code", *CD.header[1:]]),
        "missing_code_column",
        None,
        0,
    ),
    "one column": (b"A\n1\n", "missing_code_column", None, 0),
    "header only": (make_csv(), "empty_code_column", None, 0),
    "no code": (make_csv(",U1,1,2,3,4"), "empty_code_column", None, 0),
    "bad first code": (
        make_csv("cd001,U0,1,2,3,4", VALID_RECORD),
        "unknown_family",
        None,
        0,
    ),
    "malformed first code": (
        make_csv("CDX,U1,1,2,3,4", "CD002,U2,1,2,3,4"),
        "loaded",
        "stg_CD002",
        1,
    ),
    "narrow": (
        make_csv("CD001,U1,1,2,3", header=CD.header[:-1]),
        "header_mismatch",
        None,
        0,
    ),
    "trailing comma": (
        make_csv(VALID_RECORD, header=[*CD.header, ""]),
        "header_mismatch",
        None,
        0,
    ),
    "exact AB": (
        make_csv("AB001,P1,C1,O1,1,2", header=AB.header),
        "loaded",
        "stg_AB001",
        1,
    ),
    "renamed": (
        make_csv("AB001,P1,C1,O1,1,2", header=[*AB.header[:2], *"CDEF"]),
        "loaded",
        "stg_AB001",
        1,
    ),
    "other header": (make_csv("AB001,U1,1,2,3,4"), "loaded", "stg_AB001", 1),
    "swapped": (
        make_csv("U1,CD001,1,2,3,4", header=[*CD.header[1::-1], *CD.header[2:]]),
        "no_valid_rows",
        None,
        0,
    ),
    "incomplete": (
        make_csv("CD001,U1,1,2,3,NA", "CD001,U2,1,2"),
        "empty_after_cleaning",
        None,
        0,
    ),
    "bad measure": (
        make_csv("CD001,U1,1d,2,3,4", "CD001,U2,1,2,3,4"),
        "bad_measure",
        None,
        0,
    ),
    "text in dropped rows": (
        make_csv("CD001,U0,x,,3,4", "CD1,U0,x,2,3,4", VALID_RECORD),
        "loaded",
        "stg_CD001",
        1,
    ),
    "spellings": (
        make_csv("CD001,007,1,2,3,4", "CD001,007,1.0,2,3,4", "CD001,7,1,2,3,4"),
        "loaded",
        "stg_CD001",
        2,
    ),
    "mixed": (
        make_csv("CD001,U1,,2,3,4", "CD002,U2,1,2,3,4", "ZZ999,U3,1,2,3,4"),
        "loaded",
        "stg_CD002",
        2,
    ),
    "foreign route": (
        make_csv("CD001,U1,,2,3,4", "AB001,U2,1,2,3,4"),
        "loaded",
        "stg_AB001",
        1,
    ),
    "quoting": (
        make_csv(*(f'CD001,"{unit}",1,2,3,4' for unit in ("a,b", 'a""b', "a\nb"))),
        "loaded",
        "stg_CD001",
        3,
    ),
    "x 2+y": (
        b"\xef\xbb\xbf" + make_csv("", VALID_RECORD, " ").replace(b"\n", b"\r\n"),
        "loaded",
        "stg_CD001",
        1,
    ),
}


def index_by_case(df):
    rows_by_case = {name: [] for name in CASES}
    for row in df.collect():
        rows_by_case[row.source_file.removeprefix("raw/").removesuffix(".csv")].append(
            row
        )
    return rows_by_case


def test_rerun_duplicates_staging_rows_but_leaves_production_unchanged(spark, tmp_path):
    landing = make_landing_archive(
        spark,
        {"raw/a.csv": make_csv(VALID_RECORD), "raw/b.csv": make_csv(VALID_RECORD)},
    )
    staging = StagingArea(spark, tmp_path / "staging")
    for timestamp in (T1, T2):
        result = ingest_and_promote(
            landing, staging, tmp_path / "production", clock=timestamp
        )
        assert result.report.count() == 2
        assert collect_rows(result.tables[CD].read(), "unit_id", "updated_at") == [
            ("U1", T1)
        ]
    assert staging.read(CD).count() == 4
