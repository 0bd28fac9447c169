"""Streaming upserts of staged rows into a production table."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.families import STAGED_ORDER
from gaugeline.functions.sql import with_columns, literal, quoted_list
from gaugeline.functions.values import hashed_key
from gaugeline.operators.shape import Transform
from gaugeline.operators.upsert import latest
from gaugeline.session import resolve_run_timestamp
from gaugeline.storage.paths import Location
from gaugeline.storage.tables import KeyedTable
from gaugeline.streaming.run import start


def promote_stream(
    staged_df: DataFrame,
    target: KeyedTable,
    transform: Transform,
    checkpoint_dir: Location,
    run_timestamp: datetime | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each batch into `target`, giving the same final result as a single `promote` of all rows.

    Each stored row records the staging order of its source row and is only updated by a row that is
    at least as recent. Late rows and replayed batches are therefore safe, and a simple transform needs
    no streaming state. A pivot becomes a streaming aggregate that re-emits a group whenever it changes.

    Rows with the same id can differ in their text columns. Rows inserted by this stream therefore also
    have those columns updated from the latest row, while rows from other writers keep their values.
    """
    candidates = transform(staged_df)
    source_df, id_expr = (
        (candidates.rows, "id")
        if candidates.unhashed is None
        else (candidates.unhashed, hashed_key("id"))
    )
    stream_id = literal(hashlib.sha256(str(checkpoint_dir).encode()).hexdigest()[:16])
    is_not_stale = "(stored._staged IS NULL OR incoming._staged >= stored._staged)"
    data_columns = [
        column
        for column in candidates.rows.columns
        if column not in ("id", *STAGED_ORDER)
    ]
    update_conditions = dict.fromkeys(
        data_columns, f"{is_not_stale} AND stored._inserted_by = {stream_id}"
    )
    update_conditions |= dict.fromkeys([*candidates.updates, "_staged"], is_not_stale)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = with_columns(
            latest(batch_df, ["id"]),
            id=id_expr,
            updated_at=literal(resolve_run_timestamp(run_timestamp)),
            _staged=f"struct({quoted_list(STAGED_ORDER)})",
            _inserted_by=stream_id,
        )
        target.upsert(latest_df.drop(*STAGED_ORDER), update_conditions)

    writer = source_df.writeStream.outputMode("update").foreachBatch(merge_batch)
    return start(
        staged_df.sparkSession, writer, checkpoint_dir, every, state_partitions
    )
