"""Streaming file ingestion and row cleaning."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.families import STANDARD_FAMILIES, Family, Registry
from gaugeline.functions.sql import with_columns, literal, quoted
from gaugeline.operators.clean import drop_incomplete_rows, keep_valid_codes
from gaugeline.operators.upsert import latest
from gaugeline.plans.ingest import ingest_new_files
from gaugeline.session import resolve_run_timestamp
from gaugeline.sources.landing import Landing
from gaugeline.storage.paths import Location
from gaugeline.storage.staging import Staging
from gaugeline.streaming.run import start


def watch_landing(
    landing: Landing,
    staging: Staging,
    checkpoint_dir: Location,
    registry: Registry = STANDARD_FAMILIES,
    every: str | None = None,
    after_batch: Callable[[], object] | None = None,
    settle: timedelta = timedelta(0),
) -> StreamingQuery:
    """Poll the landing area and ingest each file exactly once, regardless of its name, size or age.

    Each trigger lists the landing area on the executors and ingests the files with no recorded outcome,
    so file names aren't tracked in memory. A file that changes while being read, or that can't be
    fetched from storage, is retried on the next trigger. If partially uploaded files are visible, set
    `settle` to defer each file until it has been unmodified for that long.

    `after_batch` is called after each trigger, e.g. to run `promote_new_rows`.
    """

    def ingest_batch(tick_df: DataFrame, batch_id: int) -> None:
        now = resolve_run_timestamp()
        is_recently_modified = f"last_modified > {literal(now - settle)} AND last_modified < {literal(now + settle)}"
        ingest_new_files(
            landing,
            staging,
            registry,
            manifest=landing.manifest().where(f"({is_recently_modified}) IS NOT TRUE"),
        )
        if after_batch:
            after_batch()

    tick_stream = staging.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(
        staging.spark,
        tick_stream.writeStream.foreachBatch(ingest_batch),
        checkpoint_dir,
        every,
    )


def ingest_stream(
    notifications_df: DataFrame,
    landing: Landing,
    staging: Staging,
    checkpoint_dir: Location,
    registry: Registry = STANDARD_FAMILIES,
    every: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Like `watch_landing`, but for stores too large to list: `notifications_df` streams file events as manifest rows.

    Replayed batches and duplicate notifications append nothing. A file left pending is retried
    on its next notification, or by the next `ingest_new_files` run.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest(
            batch_df, ["source_file"], order=["last_modified", "size_bytes"]
        )
        ingest_new_files(landing, staging, registry, manifest=latest_df)
        if after_batch:
            after_batch()

    return start(
        notifications_df.sparkSession,
        notifications_df.writeStream.foreachBatch(ingest_batch),
        checkpoint_dir,
        every,
    )


def clean_stream(
    feed_df: DataFrame,
    family: Family,
    output_dir: Location,
    checkpoint_dir: Location,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Clean and deduplicate each file's rows and append them to `output_dir` as Parquet, exactly once.

    There is no watermark, so duplicates are dropped no matter how late they arrive.
    """
    valid_df = drop_incomplete_rows(
        keep_valid_codes(feed_df.select("source_file", *family.columns))
    )
    # The state store compares bytes, so 0.0 and -0.0 would be distinct. Adding zero normalizes -0.0 to 0.0.
    normalized_df = with_columns(
        valid_df, **{measure: f"{quoted(measure)} + 0D" for measure in family.measures}
    )
    writer = (
        normalized_df.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", str(output_dir))
    )
    return start(feed_df.sparkSession, writer, checkpoint_dir, every, state_partitions)
