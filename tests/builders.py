"""Test helpers for building landing folders and staged rows."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import CD, LandingArchive, LandingFolder

T1, T2, T3 = (datetime(2025, month, 15, 12, 0, 0, 123456) for month in (1, 2, 3))


def make_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def make_df(spark, rows, schema):
    """Build a DataFrame through Arrow to avoid starting a Python worker per partition."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_csv(*lines, header=CD.header):
    return "\n".join([",".join(header), *lines, ""]).encode()


def make_landing_folder(spark, root, files, **options):
    """Write `files`, a mapping of object keys to bytes, under `root` and return its `LandingFolder`."""
    root.mkdir(exist_ok=True)
    for key, body in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
    return LandingFolder(spark, root, **options)


def make_landing_archive(spark, files, **options):
    rows = [(key, T1, body) for key, body in files.items()]
    return LandingArchive(
        make_df(
            spark, rows, "object_key string, last_modified timestamp_ntz, body binary"
        ),
        **options,
    )


def load(spark, family, rows, processing_ts=T1, source_file="raw/a.csv"):
    """Build the staged rows of one file from tuples of data values in column order."""
    staged_rows = [
        (*row, processing_ts, source_file, row_no, f"stg_{rows[0][0]}")
        for row_no, row in enumerate(rows, start=1)
    ]
    return make_df(spark, staged_rows, family.staging_schema)


def make_cd_load(
    spark, readings, processing_ts=T1, source_file="raw/a.csv", code="CD001"
):
    """Build staged CD rows from (unit, value) pairs, using the value for all four measures."""
    return load(
        spark,
        CD,
        [(code, unit, *[value] * 4) for unit, value in readings],
        processing_ts,
        source_file,
    )
