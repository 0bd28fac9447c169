import os
from datetime import datetime, timedelta
from threading import Event

import pytest

from gaugeline import (
    CD,
    CD_SHAPE,
    EF,
    EF_SHAPE,
    OUTCOMES,
    KeyedTable,
    StagingArea,
    promote,
)
from gaugeline.queries.streams import stream_ingest_to_staging
from gaugeline.streaming.ingest import clean_stream, ingest_stream, watch_landing
from gaugeline.streaming.monitors import (
    hourly_measures,
    hourly_table,
    upsert_summary_stream,
)
from gaugeline.streaming.promote import promote_stream
from tests.builders import (
    T1,
    T2,
    T3,
    make_csv,
    make_landing_folder,
    make_df,
    load,
    make_cd_load,
)
from tests.compare import collect_rows


class StreamInput:
    """An input directory for test batches and the checkpoint directory of the stream that reads it."""

    def __init__(self, root):
        self.folder = str(root / "inbox")
        self.progress = root / "progress"

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)
        return df.sparkSession.readStream.schema(df.schema).parquet(self.folder)

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a failure just after the batch was written."""
        last_batch_id = max(
            int(path.name) for path in (self.progress / "commits").glob("[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self.progress / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def inbox(tmp_path):
    return StreamInput(tmp_path)


def test_old_hidden_and_empty_files_are_processed_once_despite_batch_replay(
    spark, tmp_path, inbox
):
    staging = StagingArea(spark, tmp_path / "staging")
    body = make_csv("CD001,U1,1,2,3,4")
    root = tmp_path / "landing [1] 100%"
    landing = make_landing_folder(spark, root, {"raw/a b+%41.csv": body})
    watch_landing(landing, staging, inbox.progress, [CD]).awaitTermination()
    assert collect_rows(staging.read(CD), "source_file") == [("raw/a b+%41.csv",)]

    inbox.forget_last_batch()
    make_landing_folder(
        spark,
        root,
        {"raw/old.csv": body, "raw/_hidden.csv": body, "raw/empty.csv": b""},
    )
    os.utime(root / "raw/old.csv", (1, 1))
    watch_landing(landing, staging, inbox.progress, [CD]).awaitTermination()

    assert collect_rows(staging.log(OUTCOMES), "source_file", "status") == [
        ("raw/_hidden.csv", "loaded"),
        ("raw/a b+%41.csv", "loaded"),
        ("raw/empty.csv", "read_error"),
        ("raw/old.csv", "loaded"),
    ]
    assert staging.read(CD).count() == 3


def test_watch_landing_ingests_all_files_without_restart(spark, tmp_path, inbox):
    staging = StagingArea(spark, tmp_path / "staging")
    body = make_csv("CD001,U1,1,2,3,4", "CD001,U2,1,2,3,4")
    root, done = tmp_path / "landing", Event()
    landing = make_landing_folder(spark, root, {"raw/uploading.csv": body[:-9]})

    def upload_files():
        """After the first trigger, finish the upload, add files and backdate them all past the settle period."""
        if staging.log(OUTCOMES) is not None:
            done.set()
            return
        files = {
            "raw/uploading.csv": body,
            "raw/_b.csv": body,
            "raw/_late/c.csv": body,
            "raw/empty.csv": b"",
        }
        make_landing_folder(spark, root, files)
        for key in files:
            os.utime(root / key, (1, 1))

    query = watch_landing(
        landing,
        staging,
        inbox.progress,
        [CD],
        "1 second",
        upload_files,
        settle=timedelta(hours=1),
    )
    try:
        assert done.wait(300), query.exception()
    finally:
        query.stop()
    assert collect_rows(staging.log(OUTCOMES), "source_file", "rows_loaded") == [
        ("raw/_b.csv", 2),
        ("raw/_late/c.csv", 2),
        ("raw/empty.csv", 0),
        ("raw/uploading.csv", 2),
    ]


def test_duplicate_notifications_stage_file_once(spark, tmp_path, inbox):
    landing = make_landing_folder(
        spark, tmp_path / "landing", {"raw/a.csv": make_csv("CD001,U1,1,2,3,4")}
    )
    staging = StagingArea(spark, tmp_path / "staging")
    notification_df = landing.manifest()
    for _ in range(2):
        ingest_stream(
            inbox.deliver(notification_df.union(notification_df)),
            landing,
            staging,
            inbox.progress,
            [CD],
        ).awaitTermination()
    assert staging.read(CD).count() == 1


def test_late_row_does_not_overwrite_newer_row(spark, tmp_path, inbox):
    target = KeyedTable(spark, tmp_path / "target")
    stream = inbox.deliver(make_cd_load(spark, [("U1", None)], T2))
    query = promote_stream(
        stream, target, CD_SHAPE, inbox.progress, T3, every="0 seconds"
    )
    try:
        query.processAllAvailable()
        inbox.deliver(make_cd_load(spark, [("U1", 1.0), ("U2", 1.0)], T1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(target.read(), "unit_id", "column_a_stage_a") == [
        ("U1", None),
        ("U2", 1.0),
    ]


def test_load_can_span_batches_and_replay_is_idempotent(spark, tmp_path, inbox):
    target = KeyedTable(spark, tmp_path / "target")
    promote(
        load(spark, EF, [("EF001", "S", "11", "test", 0.0, 0.0, 0.0)]),
        target,
        EF_SHAPE,
        T3,
    )
    older_df = load(spark, EF, [("EF001", "P", "11", "test", 9.0, 9.0, 9.0)], T1)
    readings = [("P1", 1.0), ("P1", 4.0), ("S1", 7.0)]
    newer_df = load(
        spark,
        EF,
        [("EF001", parent, "1", "test", *[value] * 3) for parent, value in readings],
        T2,
    )

    for batch_df in (older_df, newer_df.where("row_no = 1"), newer_df):
        stream = inbox.deliver(batch_df)
        promote_stream(stream, target, EF_SHAPE, inbox.progress, T3).awaitTermination()
    inbox.forget_last_batch()
    promote_stream(stream, target, EF_SHAPE, inbox.progress, T3).awaitTermination()

    assert collect_rows(target.read(), "parent_id", "child_position", "test") == [
        ("P1", "1", 2.0),
        ("S", "11", 7.0),
    ]


def test_clean_stream_deduplicates_across_batches(spark, tmp_path, inbox):
    for row_no, (source_file, signed_zero) in enumerate(
        [("a", 0.0), ("b", 0.0), ("a", -0.0)]
    ):
        row = ("EF001", "P", "1", "", signed_zero, 2.0, 3.0, source_file, row_no, T1)
        stream = inbox.deliver(make_df(spark, [row], EF.feed_schema))
        clean_stream(
            stream, EF, tmp_path / "clean", inbox.progress, state_partitions=3
        ).awaitTermination()
    assert len(list((inbox.progress / "state/0").glob("[0-9]"))) == 3
    assert collect_rows(spark.read.parquet(str(tmp_path / "clean")), "source_file") == [
        ("a",),
        ("b",),
    ]


def test_hourly_table_updates_after_each_batch_and_counts_late_rows(
    spark, tmp_path, inbox
):
    table = hourly_table(spark, tmp_path / "hourly")
    january = datetime(2025, 1, 15, 12)
    march = datetime(2025, 3, 15, 12)
    for timestamps, expected in [
        ([T1, T3], [(january, 1), (march, 1)]),
        ([january], [(january, 2), (march, 1)]),
    ]:
        rows = [
            ("EF001", "P", "1", "test", 1.0, 2.0, 3.0, "a", 1, timestamp)
            for timestamp in timestamps
        ]
        stream = inbox.deliver(make_df(spark, rows, EF.feed_schema))
        upsert_summary_stream(
            hourly_measures(stream, EF), table, inbox.progress
        ).awaitTermination()
        assert collect_rows(table.read(), "hour_start", "rows_read") == expected
