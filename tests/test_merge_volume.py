"""Tests that merges minimize shuffle volume without losing data."""

import hashlib
from collections import Counter

import pytest

from gaugeline import CD_SHAPE, KeyedTable
from gaugeline.audits.production import merge_counts
from gaugeline.operators import lookup
from gaugeline.operators.shape import Candidates
from gaugeline.plans.promote import select_latest_candidates
from tests.builders import T1, make_df, make_cd_load
from tests.compare import collect_rows

ROW_SCHEMA = "id string, production_code string, value int"
ID = hashlib.md5(b"CD001U1").hexdigest()


def test_merge_shuffles_each_side_once(spark, tmp_path, written_plans):
    df = make_df(spark, [("a", "CD001", 0)], ROW_SCHEMA)
    KeyedTable(spark, tmp_path).create(df).upsert(df, ["value"])
    assert list(written_plans.values())[-1].count("Exchange ") == 2


@pytest.mark.parametrize("broadcast_rows", [lookup.BROADCAST_ROWS, 0])
def test_sliced_merge_of_large_production_code_matches_updated_rows(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("gaugeline.storage.tables._SLICE_ROWS", 10)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    existing = [(key, "CD001" if key % 7 else "CD002", 0) for key in range(30)]
    table = KeyedTable(spark, tmp_path).create(
        make_df(spark, existing, ROW_SCHEMA.replace("id string", "id int"))
    )
    incoming = [(key, "CD001", 1) for key in range(10, 40)]
    table.upsert(
        make_df(spark, incoming, ROW_SCHEMA.replace("id string", "id bigint")),
        ["value"],
    )
    assert Counter(collect_rows(table.read())) == Counter(
        [(*row[:2], int(row[0] >= 10)) for row in existing] + incoming[20:]
    )


def test_omit_and_restore_round_trips_any_id(spark):
    ids = [ID, ID.upper(), "", "=", None]
    df = make_df(
        spark,
        [(key, "CD001", "U1") for key in ids],
        "id string, production_code string, unit_id string",
    )
    omitted_df = CD_SHAPE.derivable.omit(df)
    assert omitted_df.first().id == ""
    assert [row.id for row in CD_SHAPE.derivable.restore(omitted_df).collect()] == ids


def test_latest_candidates_match_whether_ids_are_hashed_before_or_after_deduplication(
    spark,
):
    unit_ids = ["U1", "U1", None, "", "=", "😀" * 13, "x" * 50, "x" * 51, "x" * 51]
    candidates = CD_SHAPE(
        make_cd_load(spark, [(unit_id, float(i)) for i, unit_id in enumerate(unit_ids)])
    )
    prehashed = Candidates(candidates.rows, candidates.updates)
    assert collect_rows(select_latest_candidates(candidates, T1)) == collect_rows(
        select_latest_candidates(prehashed, T1)
    )


def test_merge_counts_distinguishes_hex_ids_that_decode_to_same_bytes(spark):
    df = make_df(
        spark, [(key, "CD001", 0) for key in (ID, ID.upper(), "0a", "a")], ROW_SCHEMA
    )
    assert collect_rows(merge_counts(df.where(f"id IN ('{ID}', 'a')"), df, df)) == [
        ("CD001", 0, 2, 2, 4)
    ]
