"""Replay stored tables through a streaming job, to backfill it or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.sql import with_columns
from gaugeline.session import run_concurrently
from gaugeline.storage.paths import StoragePath
from gaugeline.storage.scratch import HIGH_COMPRESSION_CODEC, Scratch

NUM_DELIVERIES = 3


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Stream all rows of `tables` through `job`, which takes one stream per table and must terminate on its own.

    Rows are hash-partitioned into deliveries, so a file's rows are split up and arrive out of order.
    The job is restarted for each delivery and must resume from its own checkpoint.
    """
    spark = tables[0].sparkSession
    with Scratch(spark) as scratch:

        def write_deliveries(table: DataFrame) -> StoragePath:
            folder = StoragePath(spark, scratch.location("replay"))
            # One scan per delivery is cheaper than a partitioned write, which sorts all rows.
            for delivery in range(num_deliveries):
                delivery_df = with_columns(
                    table, _delivery=f"pmod(xxhash64(*), {num_deliveries})"
                ).where(f"_delivery = {delivery}")
                delivery_df.drop("_delivery").write.parquet(
                    f"{folder}/waiting/{delivery}", compression=HIGH_COMPRESSION_CODEC
                )
            (folder / "inbox").make_folder()
            return folder

        folders = run_concurrently(spark, write_deliveries, tables)
        streams = [
            spark.readStream.schema(table.schema).parquet(
                f"{folder}/inbox", recursiveFileLookup=True
            )
            for table, folder in zip(tables, folders)
        ]
        for delivery in range(num_deliveries):
            for folder in folders:
                (folder / f"waiting/{delivery}").move_to(folder / f"inbox/{delivery}")
            job(*streams).awaitTermination()
