"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.sql import with_columns, is_one_of, quoted_list
from gaugeline.storage.scratch import MaterializedRows

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 << 20

_HOT_SHARE = 0.002


def fits_broadcast(lookup: MaterializedRows) -> bool:
    return lookup.count <= BROADCAST_ROWS and lookup.size_bytes <= BROADCAST_BYTES


def hot_key_predicate(rows: DataFrame, columns: Sequence[str], share: float) -> str:
    """Return a SQL predicate matching every key with more than `share` of the rows, with few false positives.

    Runs one Misra-Gries pass, which keeps at most `1 / share` hashes per task.
    """
    key_hash = f"xxhash64({quoted_list(columns)})"
    return is_one_of(
        key_hash,
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], share).first()[0],
    )


def join_lookup(
    rows: DataFrame, lookup: MaterializedRows, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key. `how` must be inner or one of the left joins.

    Uses a broadcast join if the lookup's measured size allows it, and a salted join otherwise. For the
    latter, one pass finds up to `1 / _HOT_SHARE` hot keys that may exceed `_HOT_SHARE` of the rows.
    Their lookup rows are replicated for every salt value, and their input rows are spread across the salts.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup.rows), list(on), how)

    is_hot = hot_key_predicate(rows, on, _HOT_SHARE)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = with_columns(
        rows, _salt=f"IF({is_hot}, spark_partition_id() % {num_salts}, 0)"
    )
    replicated_df = with_columns(
        lookup.rows, _salt=f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
