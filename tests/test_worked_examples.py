"""Test reports on small synthetic snapshots against manually calculated results."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from gaugeline import AB, CD, STANDARD_SHAPES
from gaugeline.queries import catalog
from tests.builders import T1, T2, T3, make_arrow_table, make_csv
from tests.compare import assert_same_rows

A, B, C, D = CD.measures
DAY = timedelta(days=1)
MAX_LENGTH_UNIT_ID = "\N{STRAIGHT RULER}" * 25


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def cd_row(unit="U", a=1.0, b=2.0, code="CD001"):
    return code, unit, a, b, 3.0, 4.0


def ab_row(parent="P", position="1", operator="O", a=1.0, code="AB001"):
    return code, parent, position, operator, a, 2.0


def ef_row(parent="P", position="1", label="test", value=1.0, code="EF001"):
    return code, parent, position, label, value, value, value


def feed_rows(*rows, file="f", at=T1, first=1):
    return [(*row, file, row_no, at) for row_no, row in enumerate(rows, first)]


def staged(*rows, file="f", at=T1, table=None):
    return [
        (*row, at, file, row_no, table or f"stg_{row[0]}")
        for row_no, row in enumerate(rows, 1)
    ]


# Maps each query name to (input rows by non-empty table, expected rows).
EXAMPLES = {
    "daily_feed_quality": (
        {
            "cd_feed": feed_rows(
                cd_row(), cd_row(None), cd_row(""), cd_row(code=None), cd_row(code=None)
            )
            + feed_rows(cd_row(), cd_row(None), at=T2, first=6)
            + feed_rows(cd_row(), file="g", at=T2)
        },
        [("CD", T1.date(), 1, 5, 2, 0, 1, 2), ("CD", T2.date(), 2, 3, 0, 2, 0, 1)],
    ),
    "feed_column_profile": (
        {
            "cd_feed": feed_rows(
                cd_row(None, 0.0),
                cd_row(None, -0.0, None),
                cd_row("", 5.0),
                cd_row(MAX_LENGTH_UNIT_ID, 5.0),
            )
        },
        [
            ("CD", "production_code", 0, 0, 1, 5, None, None),
            ("CD", "unit_id", 2, 1, 2, 25, None, None),
            ("CD", A, 0, 0, 2, None, 0.0, 5.0),
            ("CD", B, 1, 0, 1, None, 2.0, 2.0),
            ("CD", C, 0, 0, 1, None, 3.0, 3.0),
            ("CD", D, 0, 0, 1, None, 4.0, 4.0),
            *(
                (family.name, column, 0, 0, 0, None, None, None)
                for family in STANDARD_SHAPES.keys() - {CD}
                for column in family.columns
            ),
        ],
    ),
    "invalid_code_summary": (
        {
            "ab_feed": feed_rows(
                *(
                    ab_row(code=code)
                    for code in [
                        "AB001",
                        None,
                        "",
                        "ab-001",
                        "ab-001",
                        "AB001\n",
                        "AB００１",
                    ]
                )
            )
            + feed_rows(ab_row(code="ab-001"), file="g", at=T2)
        },
        [
            ("AB", "", 1, 1, T1, T1, None),
            ("AB", "ab-001", 3, 2, T1, T2, "AB001"),
            ("AB", "AB001\n", 1, 1, T1, T1, "AB001"),
            ("AB", "AB００１", 1, 1, T1, T1, None),
        ],
    ),
    "single_code_check": (
        {
            "cd_feed": feed_rows(
                cd_row(None), cd_row(code="cd002"), file="raw/x/CD001.csv"
            )
            + feed_rows(cd_row(), cd_row(), file="CD001.csv")
            + feed_rows(cd_row(), file="raw/cd001.csv")
            + feed_rows(cd_row(), cd_row(code="ZZ999"), file="two")
            + feed_rows(cd_row(code=None), file="none")
        },
        [
            ("CD", "raw/x/CD001.csv", 1, "CD001.csv", "ok"),
            ("CD", "CD001.csv", 1, "CD001.csv", "ok"),
            ("CD", "raw/cd001.csv", 1, "CD001.csv", "name_mismatch"),
            ("CD", "two", 2, None, "multiple_codes"),
            ("CD", "none", 0, None, "missing_code"),
        ],
    ),
    "label_coverage_audit": (
        {
            "ef_staging": staged(
                ef_row("P1", "1"),
                ef_row("P", "11", value=4.0),
                ef_row(None, "1", value=None),
                ef_row(label=" TEST ", value=None),
                ef_row(label="test\t"),
                ef_row(label=""),
                ef_row(label=None),
            )
        },
        [
            ("EF001", "test", 3, 2, 2.5, True, "test"),
            ("EF001", " TEST ", 1, 1, None, False, "test"),
            ("EF001", "test\t", 1, 1, 1.0, False, None),
            ("EF001", "", 1, 1, 1.0, False, None),
        ],
    ),
    "surrogate_key_collisions": (
        {
            "ef_staging": staged(
                ef_row("P1", "1"),
                ef_row("P", "11"),
                ef_row("P", "11"),
                ef_row("Q"),
                ef_row("Q", label="other"),
            ),
            "ab_staging": staged(ab_row(None, None), ab_row(None, "")),
        },
        [
            ("EF", md5("EF001P11"), 2, 3, "P", "P1"),
            ("AB", md5("AB001O"), 2, 2, None, None),
        ],
    ),
    "truncation_audit": (
        {
            "cd_staging": staged(
                cd_row(MAX_LENGTH_UNIT_ID),
                cd_row(MAX_LENGTH_UNIT_ID + " "),
                cd_row(MAX_LENGTH_UNIT_ID + " "),
                cd_row(MAX_LENGTH_UNIT_ID + "ab"),
                cd_row("x" * 25),
                cd_row(None),
            ),
            "ef_staging": staged(ef_row(position="123456")),
        },
        [
            ("CD", "unit_id", MAX_LENGTH_UNIT_ID, 3, 3, 27),
            ("EF", "child_position", "12345", 1, 1, 6),
        ],
    ),
    "misrouted_rows": (
        {
            "cd_staging": staged(
                cd_row(),
                cd_row(None, code="CD002"),
                cd_row(code="AB001"),
                table="stg_CD001",
            )
            + staged(cd_row(code="CD002"), at=T2, table="stg_CD001")
            + staged(cd_row(code="AB001"), file="g")
        },
        [
            ("CD", "stg_CD001", "CD002", True, False, 2, 1, T2),
            ("CD", "stg_CD001", "AB001", True, True, 1, 1, T1),
            ("CD", "stg_AB001", "AB001", False, True, 1, 1, T1),
        ],
    ),
    "load_lineage": (
        {
            "cd_staging": staged(cd_row(), cd_row(None), file="Z") * 2
            + staged(cd_row(""), cd_row("V"), file="a")
            + staged(cd_row(), cd_row("V"), file="Z", at=T2)
        },
        [
            ("Z", T1, 4, 2, 0, True),
            ("a", T1, 2, 2, 1, False),
            ("Z", T2, 2, 2, 2, False),
        ],
    ),
    "merge_change_feed": (
        {
            "cd_staging": staged(
                cd_row(a=9.0),
                cd_row(a=-0.0, b=None),
                cd_row("N", None, None),
                cd_row("S", None),
            ),
            "cd_production": [
                (md5(f"CD001{row[1]}"), *row, T1)
                for row in (cd_row(a=0.0), cd_row("S", None), cd_row("X"))
            ],
        },
        [
            (md5("CD001U"), B, "update", 2.0, None, "f"),
            (md5("CD001N"), C, "insert", None, 3.0, "f"),
            (md5("CD001N"), D, "insert", None, 4.0, "f"),
        ],
    ),
    "pivot_erasure_audit": (
        {
            "ef_staging": staged(ef_row(value=9.0))
            + staged(ef_row(), ef_row(value=2.0), at=T2)
            + staged(ef_row(label="Test"), ef_row("new", label="x"), file="g", at=T3),
            "ef_production": [
                (md5("EF001P1"), "EF001", "P", "1", "P1", 7.0, 8.0, None, T1)
            ],
        },
        [
            (md5("EF001P1"), "comment", 7.0, "g", T3, None),
            (md5("EF001P1"), "test", 8.0, "g", T3, 1.5),
        ],
    ),
    "production_key_audit": (
        {
            "cd_production": [
                (md5("CD001"), *cd_row(None), T1),
                (md5("CD001" + MAX_LENGTH_UNIT_ID), *cd_row(MAX_LENGTH_UNIT_ID), T1),
                (
                    md5("CD001" + MAX_LENGTH_UNIT_ID + "x"),
                    *cd_row(MAX_LENGTH_UNIT_ID),
                    T1,
                ),
                ("edited", *cd_row(MAX_LENGTH_UNIT_ID[1:]), T1),
                (md5("CD001U").upper(), *cd_row(), T1),
                ("lost", *cd_row(None), T1),
            ]
        },
        [("CD", "CD001", 6, 2, 1, 3)],
    ),
    "measure_outliers": (
        # With eight values, Q1 and Q3 are the second and sixth, so the IQR bounds are -2 and 5.
        {
            "ef_staging": staged(
                *(
                    ("EF001", "P", "1", "test", a, None, 1.0)
                    for a in (-2.0, 1.0, 1.0, 2.0, 2.0, 2.0, 5.0, 5.5, None)
                )
            )
            * 2
        },
        [("f", T1, 8, A, "EF001", 5.5, -2.0, 5.0)],
    ),
    "daily_measure_trend": (
        {
            "ef_staging": staged(ef_row(), ef_row())
            + staged(ef_row(value=4.0), at=T1 + DAY)
            + staged(ef_row(value=None), at=T1 + 2 * DAY)
            + staged(ef_row(value=6.0), at=T1 + 7 * DAY)
            + staged(ef_row(value=0.0), at=T1 + 8 * DAY)
        },
        [
            ("EF001", T1.date(), 2, 1.0, 0, None),
            ("EF001", T1.date() + DAY, 1, 4.0, 2, 1.0),
            ("EF001", T1.date() + 7 * DAY, 1, 6.0, 3, 2.0),
            ("EF001", T1.date() + 8 * DAY, 1, 0.0, 2, 5.0),
        ],
    ),
    "unit_cross_family_record": (
        {
            "cd_production": [
                ("1", *cd_row(MAX_LENGTH_UNIT_ID), T1),
                ("2", *cd_row(MAX_LENGTH_UNIT_ID, None, code="CD002"), T1),
                ("3", *cd_row(None), T1),
            ],
            "ab_production": [
                ("1", "AB001", "P", "1", MAX_LENGTH_UNIT_ID + "1", "O", 2.0, T1),
                ("2", "AB001", "P", "2", MAX_LENGTH_UNIT_ID + "2", None, 5.0, T1),
            ],
            "ef_production": [("1", "EF001", "", "", "", None, 8.0, 9.0, T1)],
        },
        [
            (MAX_LENGTH_UNIT_ID, 2, 2, 0, 1, 1.0, 3.5, None, None, None),
            ("", 0, 0, 1, 0, None, None, None, 8.0, 9.0),
        ],
    ),
    "parent_rollup": (
        {
            "ab_staging": staged(
                ab_row(a=99.0),
                ab_row(position="9", a=4.0),
                ab_row(position="10", a=4.0),
            )
            + staged(ab_row(operator=None, a=50.0), file="g")
            + staged(
                ab_row(a=None),
                ab_row(position="9", operator=""),
                ab_row("gone", a=None),
                at=T2,
            )
        },
        [("AB001", "P", 3, 2, 2, 3.0, 1.0, 4.0, "10")],
    ),
    "header_repair_audit": (
        {
            "landing_objects": [
                (
                    "raw/a.csv",
                    T1,
                    make_csv(
                        "U,NA",
                        "U,CDx",
                        header=["Unit ID", CD.header[0], *CD.header[2:5], "d "],
                    ),
                ),
                ("raw/same.csv", T1, make_csv("CD001")),
                ("raw/narrow.csv", T1, make_csv("CD001", header=CD.header[:1])),
            ]
        },
        [
            ("raw/a.csv", 1, "CD", "Unit ID", "Production Code", 2),
            ("raw/a.csv", 2, "CD", "Production Code", "Unit ID", 1),
            ("raw/a.csv", 6, "CD", "d ", "Column D Stage A", None),
        ],
    ),
    "header_layout_drift": (
        {
            "landing_objects": [
                ("raw/a.csv", T1, b"a,\n1\n\n2\n"),
                ("raw/b.csv", T2, b'\xef\xbb\xbf"a",""\r\n'),
                ("raw/wide.csv", T3, b"a,\n1,2,3\n"),
                ("other/c.csv", T3, b"a,\n"),
                ("raw/d.csv", T3, make_csv("CD001", header=AB.header)),
            ]
        },
        [(["a", ""], 2, 2, T1, T2, None), (list(AB.header), 1, 1, T3, T3, "AB")],
    ),
    "resent_files": (
        {
            "landing_objects": [
                *(
                    (f"raw/{name}.csv", modified_at, b"\xff\n")
                    for name, modified_at in [("a", T1), ("Z", T1), ("A", T2)]
                ),
                *(
                    (f"raw/{i}.csv", T1, body)
                    for i, body in enumerate([b"\xff\r\n", b"", b"", None, None])
                ),
                ("raw/0.txt", T1, b"\xff\n"),
            ]
        },
        [("raw/a.csv", "raw/Z.csv", 2, 3), ("raw/A.csv", "raw/Z.csv", 2, 3)],
    ),
    "landing_backlog": (
        {
            "landing_objects": [(f"raw/{name}.csv", T2, None) for name in "abc"],
            "cd_staging": staged(cd_row(), cd_row(), file="raw/a.csv")
            + staged(cd_row(), file="raw/b.csv"),
            "ef_staging": staged(ef_row(), file="raw/gone.csv"),
            "ab_staging": staged(ab_row(), file="raw/a.csv")
            + staged(ab_row(), file="raw/a.csv", at=T2),
        },
        [
            ("raw/a.csv", 2, T2, "current"),
            ("raw/b.csv", 1, T1, "changed"),
            ("raw/c.csv", 0, None, "new"),
        ],
    ),
    "stream_unit_completion": (
        {
            "cd_staging": staged(cd_row("P11"), cd_row(None), at=T3)
            + staged(cd_row("P11"), cd_row("p11")),
            "ab_staging": staged(ab_row("P1", "1"), ab_row("p11", None), at=T2),
            "ef_staging": staged(ef_row("P", "11"), ef_row("p11", "")),
        },
        [("P11", T2, T1, T1, T2), ("p11", None, T1, T1, None)],
    ),
}


def run_on(spark, name, folder):
    schemas = {
        "schema_registry": "family string, expected_header array<string>",
        "landing_objects": "object_key string, last_modified timestamp_ntz, body binary",
    }
    for family, shape in STANDARD_SHAPES.items():
        layer_schemas = {
            "feed": family.feed_schema,
            "staging": family.staging_schema,
            "production": shape.schema,
        }
        schemas |= {
            f"{family.name.lower()}_{layer}": schema
            for layer, schema in layer_schemas.items()
        }
    rows_by_table = {
        "schema_registry": [(family.name, family.header) for family in STANDARD_SHAPES],
        **EXAMPLES[name][0],
    }
    for table, schema in schemas.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table, []), schema),
            folder / f"{table}.parquet",
        )
    return catalog()[name](spark, str(folder)).collect()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since a single example leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_on, spark, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
