"""Small synthetic test snapshots with deliberately corrupted files and edge-case rows.

Values are sampled from low-cardinality pools to produce duplicate keys, ID collisions and frequent ties.
"""

import hashlib
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from gaugeline.operators.shape import STANDARD_SHAPES

_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_LONG_TEXT = "L" * 24 + "\N{STRAIGHT RULER}"
_TEXTS = {
    "unit_id": [
        "K712",
        "K7121",
        "k712",
        "007",
        "7",
        "7 ",
        "",
        None,
        _LONG_TEXT,
        _LONG_TEXT + "1",
        _LONG_TEXT + "2",
        'a,"b"',
    ],
    "parent_id": [
        "K7",
        "K71",
        "K712",
        "K7121",
        "",
        None,
        _LONG_TEXT,
        _LONG_TEXT + "1",
        _LONG_TEXT + "11",
        "Ｋ7",
    ],
    "child_position": [
        "1",
        "12",
        "2",
        "",
        None,
        "11111",
        "111111",
        "\N{STRAIGHT RULER}",
        "１",
    ],
    "operator": [
        "Ada",
        "Ada ",
        "ada",
        "2Ada",
        "",
        None,
        "O" * 255,
        "O" * 256,
        "it's ${x} \\",
    ],
    "comment": [
        "Comment",
        "test",
        "test",
        "This is not Real",
        " TEST ",
        "\ttest",
        "teſt",
        "",
        None,
        "c" * 300,
    ],
}
# Covers month ends, the jobs' processing timestamp and local times skipped by spring DST transitions.
_TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 22),
    datetime(2025, 2, 28, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 5, 1),
]
_FILES = [
    "raw/AB001.csv",
    "raw/x/CD001.csv",
    "EF001.csv",
    "raw/Ａ.csv",
    "raw/\N{STRAIGHT RULER}.csv",
    "raw/0.csv",
]
_EDGE_CASE_KEYS = [
    *_FILES,
    "raw/_hidden.csv",
    "raw/.dot/EF002.csv",
    "raw/.csv",
    "raw/a b+c%20[1]{2}*?#.csv",
    "raw/day=1/AB002.csv",
    "raw/folder.csv/CD002.csv",
    "raw/AB001.CSV",
    "raw/AB001.csv.gz",
    "raw2/AB001.csv",
]


def _table(ddl, rows):
    schema = pa.schema(
        [
            (name.strip("`"), _TYPES[type_name])
            for name, type_name in map(str.split, ddl.split(", "))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _random_measure(rng):
    return rng.choice(
        [
            None,
            0.0,
            -0.0,
            1.5,
            1.5,
            1.5,
            2.25,
            2.25,
            3.0,
            -4.0,
            rng.choice([2.0, 2.5, 1e6]),
        ]
    )


def _random_code(rng, family):
    valid_codes = (
        [f"{family.name}001"] * 12 + [f"{family.name}002"] * 4 + ["ZZ999", "CD001"]
    )
    return rng.choice(
        [
            *valid_codes,
            f"{family.name}001K",
            f"{family.name.lower()}-001",
            f"{family.name}001\n",
            "",
        ]
    )


def _random_data_row(rng, family):
    texts = (rng.choice(_TEXTS[column]) for column in family.text_columns[1:])
    return [
        _random_code(rng, family),
        *texts,
        *(_random_measure(rng) for _ in family.measures),
    ]


def _generate_feed_rows(rng, family, size):
    pool = [_random_data_row(rng, family) for _ in range(size // 2)]
    pool += [[None, *row[1:]] for row in pool[:3]]
    rows = [
        [*rng.choice(pool), rng.choice(_FILES), row_no, rng.choice(_TIMES)]
        for row_no in range(size)
    ]
    return rows + [
        [*row, f"raw/single{i}.csv", 1, _TIMES[0]] for i, row in enumerate(pool[-12:])
    ]


def _generate_staging_rows(rng, family, size):
    tables = [
        f"stg_{family.name}001",
        f"stg_{family.name}002",
        "stg_ZZ999",
        "stg_zz999",
        "stg_a/b=c %é",
    ]
    rows = [
        [
            *_random_data_row(rng, family),
            rng.choice(_TIMES),
            rng.choice(_FILES),
            row_no,
            rng.choice(tables),
        ]
        for row_no in range(size)
    ]
    rows += [
        [*row[:-4], _TIMES[1], f"raw/alone{i}.csv", 1, f"stg_QQ00{i}"]
        for i, row in enumerate(rows[:4])
    ]
    reloaded_rows = [
        [*row[:-4], rng.choice(_TIMES), *row[-3:]] for row in rows[: size // 4]
    ]
    return rows + reloaded_rows + rows[: size // 8]


def _generate_production_rows(rng, family, staging_rows):
    shape, rows_by_id = STANDARD_SHAPES[family], {}
    for values in staging_rows[::3] + [
        _random_data_row(rng, family) for _ in staging_rows[::6]
    ]:
        row = dict(zip(family.columns, values))
        row["id"] = hashlib.md5(
            "".join(row[column] or "" for column in shape.key).encode()
        ).hexdigest()
        row.setdefault("unit_id", rng.choice(_TEXTS["unit_id"]))
        row |= {
            column: row[column] and row[column][:width]
            for column, width in shape.key.items()
        }
        row["production_code"] = rng.choice([row["production_code"]] * 5 + ["XX000"])
        readings = (_random_measure(rng) for _ in shape.values)
        rows_by_id[row["id"]] = [
            *(row[column] for column in shape.identity),
            *readings,
            rng.choice(_TIMES),
        ]
    return rows_by_id.values()
