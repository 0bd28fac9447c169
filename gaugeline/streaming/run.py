"""Helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.session import is_local
from gaugeline.storage.paths import Location

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Late rows are never dropped, so state is unbounded. RocksDB keeps it off-heap, and changelog
# checkpointing keeps each checkpoint proportional to the batch size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for a metric, and tracking it costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: Location,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint_dir`.

    `every` is the trigger interval, such as `'1 minute'`. If it is unset, the query processes all
    available data and then stops.

    The first run fixes `state_partitions` for the lifetime of the checkpoint, so choose it for the
    eventual state size. It defaults to the session's number of shuffle partitions, or to one per core
    in a local session that doesn't set that number.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = _STATE_SETTINGS | (
        {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with _temporary_conf(
        spark,
        settings
        | (
            {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        ),
    ):
        return writer.option("checkpointLocation", str(checkpoint_dir)).start()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for a streaming query to copy at startup, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
