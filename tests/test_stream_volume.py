"""Test that a streaming merge neither sorts its input nor stores hashed IDs in state."""

import hashlib

from gaugeline import EF, EF_SHAPE, KeyedTable
from gaugeline.streaming.promote import promote_stream
from gaugeline.streaming.replay import replay
from tests.builders import T3, load
from tests.compare import collect_rows


def test_replayed_pivot_groups_by_unhashed_key(spark, tmp_path, written_plans):
    target = KeyedTable(spark, tmp_path / "target")
    checkpoint_dir = str(tmp_path / "progress")
    staged_df = load(
        spark,
        EF,
        [("EF001", "P", "1", "test", *[float(value)] * 3) for value in range(9)],
    )
    replay(
        [staged_df],
        lambda stream: promote_stream(
            stream, target, EF_SHAPE, checkpoint_dir, T3, state_partitions=1
        ),
        2,
    )
    assert collect_rows(target.read(), "id", "test") == [
        (hashlib.md5(b"EF001P1").hexdigest(), 4.0)
    ]
    assert {
        "Sort " in plan for path, plan in written_plans.items() if "/waiting" in path
    } == {False}
    assert EF_SHAPE(staged_df).unhashed.first().id == b"=EF001P1"
