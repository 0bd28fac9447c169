"""Test that the unit completion stream needs no state beyond its target table."""

from gaugeline import AB, CD
from gaugeline.streaming.monitors import (
    completion_table,
    upsert_summary_stream,
    unit_completion,
)
from tests.builders import T1, T2, T3, load, make_cd_load
from tests.compare import collect_rows
from tests.test_streaming import StreamInput


def test_late_and_replayed_records_are_handled_without_state_store(spark, tmp_path):
    table = completion_table(spark, tmp_path / "table")
    ab_input = StreamInput(tmp_path / "ab")
    cd_input = StreamInput(tmp_path / "cd")
    steps = [
        (T3, "P2", [("P1", T3, None, None), ("P2", None, T2, None)]),
        (T3, "P1", [("P1", T3, T2, T3), ("P2", None, T2, None)]),
        (T1, None, [("P1", T1, T2, T2), ("P2", None, T2, None)]),
    ]
    for timestamp, unit, expected in steps:
        ab_df = load(spark, AB, [("AB001", "P", "1", "O1", 1.0, 1.0)], timestamp)
        streams = {
            AB: ab_input.deliver(ab_df),
            CD: cd_input.deliver(make_cd_load(spark, [(unit, 1.0)], T2)),
        }
        upsert_summary_stream(
            unit_completion(streams), table, ab_input.progress
        ).awaitTermination()
        assert collect_rows(table.read()) == expected
    ab_input.forget_last_batch()
    upsert_summary_stream(
        unit_completion(streams), table, ab_input.progress
    ).awaitTermination()
    assert collect_rows(table.read()) == expected
    assert not (ab_input.progress / "state").exists()
